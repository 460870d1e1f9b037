"""Sketch-based summaries: distinct counts, quantiles and heavy series.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), which aggregate
partially on every task, so the shuffle carries one small sketch per group
and task instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.functions.columns import utc_date
from fundingspark.operators.ingest import payload_latency
from fundingspark.operators.recency import SERIES

# Relative standard deviation of the distinct-count sketch; about four
# standard deviations fit inside a 5 % error bound.
DISTINCT_RSD = 0.0125
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_symbols_per_venue(funding: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct symbols per venue over all history."""
    return funding.groupBy("exchange").agg(
        F.approx_count_distinct("symbol_canonical", rsd).alias("symbols_est")
    )


def approx_apy_quantiles(funding: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per venue and UTC day: exact row count and approximate APY percentiles."""
    q = F.percentile_approx("apy_norm", [0.5, 0.9, 0.99], accuracy)
    g = (
        funding.filter(~F.isnan("apy_norm"))
        .groupBy("exchange", utc_date("ts_utc").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    )
    return g.select(
        "exchange",
        "day",
        "n_rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_series(funding: DataFrame, share: float = 0.02) -> DataFrame:
    """Series holding at least ``share`` of all rows, with their row counts.

    Counting per series is a partially aggregated hash aggregate (one small
    row per series and task), so the counts are exact at the cost of an
    estimate.  The total row count is a single scalar computed first.
    """
    total = funding.count()
    counts = funding.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.filter(F.col("rows_est") >= F.lit(float(share) * total))


def approx_latency_quantiles(feed_ticks: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per venue: distinct payloads and approximate delivery-latency percentiles."""
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    g = payload_latency(feed_ticks).groupBy("exchange").agg(
        F.count(F.lit(1)).alias("n_payloads"), q.alias("_q")
    )
    return g.select(
        "exchange",
        "n_payloads",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )
