"""Recency window and newest-observation operators.

Every time-dependent analysis looks only at *fresh* rows: those observed in
the ``max_age_min`` minutes up to the evaluation time ``as_of``.  That keeps
a crashed collector or a delisted symbol from leaving stale "latest" rows.
Giving ``as_of`` also excludes later rows, so history can be replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundingspark.functions.columns import newest_first, preferred_row_key, utc_date
from fundingspark.schema import (
    CANONICAL_COLUMNS,
    DEFAULT_MAX_AGE_MIN,
    DEFAULT_PERSIST_N,
    PARTITION_COLUMNS,
)

SERIES = ["exchange", "symbol_canonical"]

AsOf = dt.datetime | str | None


def as_of_literal(as_of: AsOf) -> Column:
    """The evaluation time as a literal timestamp, so filters reach the scan."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of)


def history_end(funding: DataFrame) -> dt.datetime | None:
    """Greatest ts_utc of a history: the natural evaluation time for replays.

    A single-row aggregate; only that scalar reaches the Spark driver.  On
    the day-partitioned store the newest day is found from the partition
    values first, so only that day's files are scanned for the time.
    """
    if set(PARTITION_COLUMNS).issubset(funding.columns):
        day = F.make_date("year", "month", "day")
        last_day = funding.select(F.max(day).alias("d")).first()["d"]
        if last_day is None:
            return None
        funding = funding.filter(day == F.lit(last_day))
    return funding.agg(F.max("ts_utc").alias("t")).first()["t"]


def _date_bound(df: DataFrame, lower: Column | None, upper: Column | None) -> Column | None:
    """Partition predicate on year/month/day matching a ts_utc range.

    A ts_utc filter alone prunes no partitions of the stored history, so when
    the partition columns are present the equivalent date range is added.
    """
    if not set(PARTITION_COLUMNS).issubset(df.columns):
        return None
    day = F.make_date("year", "month", "day")
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (day >= utc_date(lower))
    if upper is not None:
        cond = cond & (day <= utc_date(upper))
    return cond


def until(funding: DataFrame, as_of: AsOf) -> DataFrame:
    """Rows with ts_utc <= as_of; no bound when as_of is None."""
    if as_of is None:
        return funding
    upper = as_of_literal(as_of)
    cond = F.col("ts_utc") <= upper
    part = _date_bound(funding, None, upper)
    return funding.filter(cond if part is None else cond & part)


def fresh_rows(
    funding: DataFrame, as_of: AsOf = None, max_age_min: int = DEFAULT_MAX_AGE_MIN
) -> DataFrame:
    """Rows with as_of - max_age_min minutes <= ts_utc <= as_of, copies kept.

    Without ``as_of`` the window ends at the current time and has no upper
    bound, as for a live collector.
    """
    upper = as_of_literal(as_of)
    lower = upper - F.make_dt_interval(mins=F.lit(int(max_age_min)))
    cond = F.col("ts_utc") >= lower
    if as_of is not None:
        cond = cond & (F.col("ts_utc") <= upper)
    part = _date_bound(funding, lower, upper if as_of is not None else None)
    return funding.filter(cond if part is None else cond & part)


def newest_per_series(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per series: its newest row under the tie rule, 12 columns.

    ``max`` of a struct keyed by time and the tie-break columns aggregates
    partially before the shuffle, so a hot series sends one row per input
    partition rather than all of its rows to one task.
    """
    keys = keys or SERIES
    best = rows.groupBy(*keys).agg(F.max(preferred_row_key()).alias("_best"))
    return best.select(
        *[
            (F.col(c) if c in keys else F.col(f"_best.{c}")).alias(c)
            for c in CANONICAL_COLUMNS
        ]
    )


def latest_funding(
    funding: DataFrame, as_of: AsOf = None, max_age_min: int = DEFAULT_MAX_AGE_MIN
) -> DataFrame:
    """Newest fresh observation of every series; series without one are absent."""
    return newest_per_series(fresh_rows(funding, as_of, max_age_min).select(*CANONICAL_COLUMNS))


def rank_within_series(rows: DataFrame, n: int, keys: list[str] | None = None) -> DataFrame:
    """Rows ranked 1..n newest first inside each series, with ``rn``.

    ``row_number() <= n`` plans a per-partition group limit before the
    shuffle, so at most n rows of any series leave each map task.
    """
    w = Window.partitionBy(*(keys or SERIES)).orderBy(*newest_first())
    return rows.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= F.lit(int(n)))


def recent_observations(
    funding: DataFrame,
    as_of: AsOf = None,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    n: int = DEFAULT_PERSIST_N,
) -> DataFrame:
    """The newest n fresh rows of every series with their rank ``rn``."""
    fresh = fresh_rows(funding, as_of, max_age_min).select(*CANONICAL_COLUMNS)
    return rank_within_series(fresh, n).select(*CANONICAL_COLUMNS, "rn")
