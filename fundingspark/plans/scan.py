"""One whole scan: load what has landed, then rank pairs on the updated history and raise alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundingspark.operators import costs
from fundingspark.operators.anomaly import anomaly_candidates
from fundingspark.operators.recency import fresh_rows, history_end
from fundingspark.operators.spreads import breakeven_epochs
from fundingspark.plans.ingest import PAYLOAD_INGEST_BATCH_SQL
from fundingspark.plans.loading import LoadTargets, load_payloads
from fundingspark.schema import CANONICAL_COLUMNS, DEFAULT_ALERT_MAX_EPOCHS
from fundingspark.session import materialize, new_work_dir
from fundingspark.sources import history
from fundingspark.sources.tables import read_feed_ticks, read_funding, read_markets

_ALERT = ["as_of", "symbol_canonical", "short_venue", "long_venue"]


def ranked_pairs(fresh: DataFrame, as_of) -> DataFrame:
    """The breakeven ranking at ``as_of``, with anomalous legs and alerts marked."""
    venues = (
        anomaly_candidates(fresh, as_of)
        .groupBy("symbol_canonical")
        .agg(F.collect_set("exchange").alias("_anomalous"))
    )
    anomalous = lambda venue: F.coalesce(F.array_contains("_anomalous", F.col(venue)), F.lit(False))
    return (
        breakeven_epochs(fresh, as_of)
        .join(venues, "symbol_canonical", "left")
        .select(
            F.lit(as_of).cast("timestamp").alias("as_of"),
            "symbol_canonical",
            "short_venue",
            "long_venue",
            "epoch_yield",
            "binding_interval_h",
            "breakeven_epochs",
            anomalous("short_venue").alias("short_anomalous"),
            anomalous("long_venue").alias("long_anomalous"),
            (F.col("breakeven_epochs") <= F.lit(DEFAULT_ALERT_MAX_EPOCHS)).alias("alert"),
        )
    )


def scan_cycle_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed payloads on top of the history, rank pairs and raise new alerts.

    The store, its side tables and the alerts table lie under ``root``, by
    default a new folder.  Another scan over the same payloads appends no row
    and no alert, and returns the same ranking.
    """
    root = root or new_work_dir(spark, "scan")
    targets, alerts_path = LoadTargets.under(root), f"{root}/alerts"
    stored = read_funding(spark, data_dir)
    load_payloads(spark, read_feed_ticks(spark, data_dir), read_markets(spark, data_dir), targets, stored)
    parts = [stored, history.read_history(spark, targets.store_root)]
    ends = [t for t in map(history_end, parts) if t is not None]
    as_of = max(ends, default=None)
    fresh = [fresh_rows(p, as_of).select(*CANONICAL_COLUMNS) for p in parts]
    pairs = materialize(ranked_pairs(fresh[0].unionByName(fresh[1]), as_of), "ranked-pairs")
    raised = pairs.filter("alert")
    if history.path_exists(spark, alerts_path):
        raised = raised.join(spark.read.parquet(alerts_path), _ALERT, "left_anti")
    costs.append_alerts(
        costs.breakeven_alerts(raised).withColumn("as_of", F.lit(as_of).cast("timestamp")), alerts_path
    )
    return pairs.orderBy(F.col("breakeven_epochs").asc_nulls_last())


SCAN_CYCLE_SQL = f"""WITH loaded AS ({PAYLOAD_INGEST_BATCH_SQL}),
history AS (SELECT * FROM funding UNION ALL BY NAME SELECT * FROM loaded),
latest_time AS (SELECT max(ts_utc) AS as_of FROM history),
fresh AS (
    SELECT *, row_number() OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc DESC, funding_rate DESC,
        funding_interval_h DESC, predicted_rate DESC NULLS LAST, next_funding_ts DESC NULLS LAST,
        mark_price DESC NULLS LAST, index_price DESC NULLS LAST, open_interest_usd DESC NULLS LAST,
        volume_24h_usd DESC NULLS LAST, apy_norm DESC) AS rn
    FROM history, latest_time WHERE ts_utc >= as_of - INTERVAL 5 MINUTE),
series AS (
    SELECT symbol_canonical, exchange,
           count_if(rn <= 3 AND abs(apy_norm) >= 0.5 AND volume_24h_usd >= 2000000) = 3 AS anomalous,
           any_value(funding_rate) FILTER (rn = 1) AS rate, any_value(apy_norm) FILTER (rn = 1) AS apy,
           any_value(funding_interval_h) FILTER (rn = 1) AS h
    FROM fresh GROUP BY ALL),
ends AS (
    SELECT symbol_canonical, arg_min(series, (-apy, exchange)) AS s, arg_min(series, (apy, exchange)) AS l
    FROM series WHERE NOT isnan(apy) GROUP BY ALL HAVING count(*) >= 2),
pairs AS (SELECT *, (s.rate / s.h - l.rate / l.h) * least(s.h, l.h) AS epoch_yield FROM ends)
SELECT as_of, symbol_canonical, s.exchange AS short_venue, l.exchange AS long_venue, epoch_yield,
       least(s.h, l.h) AS binding_interval_h, 0.0025::DOUBLE / epoch_yield AS breakeven_epochs,
       s.anomalous AS short_anomalous, l.anomalous AS long_anomalous, 0.0025 / epoch_yield <= 3 AS alert
FROM pairs, latest_time WHERE epoch_yield > 0"""
