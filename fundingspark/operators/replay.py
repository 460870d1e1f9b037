"""Replays of the recency-based analyses at regular evaluation times.

Rather than looping over evaluation times, each row is exploded to the
evaluation times whose recency window contains it (one row per time at the
default settings), and every analysis then groups by (as_of, key).  The
whole replay is a single Spark job whose size grows with the history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundingspark.functions.columns import preferred_row_key
from fundingspark.operators.anomaly import persistence_by_key
from fundingspark.operators.recency import SERIES
from fundingspark.operators.spreads import (
    breakeven_from_pairs,
    extremes_by_symbol,
    pairs_from_extremes,
)
from fundingspark.schema import (
    CANONICAL_COLUMNS,
    DEFAULT_ABS_APY,
    DEFAULT_BASIS_COST,
    DEFAULT_MAX_AGE_MIN,
    DEFAULT_MIN_VOL,
    DEFAULT_PERSIST_N,
    DEFAULT_TAKER_FEE_TOTAL,
)

MICROS_PER_MINUTE = 60_000_000


def last_evaluation_micros(funding: DataFrame, step_minutes: int) -> int | None:
    """The first step multiple at or after the newest row, in epoch microseconds.

    A one-row aggregate; only that scalar reaches the Spark driver.
    """
    hi = funding.agg(F.max(F.unix_micros("ts_utc")).alias("hi")).first()["hi"]
    if hi is None:
        return None
    step = int(step_minutes) * MICROS_PER_MINUTE
    return int(math.ceil(hi / step) * step)


def rows_by_evaluation_time(
    funding: DataFrame, step_minutes: int, max_age_min: int, last_micros: int
) -> DataFrame:
    """Each row once per evaluation time t with t - max_age <= ts_utc <= t.

    Evaluation times are the step multiples from the first at or after the
    oldest row to ``last_micros``; the column ``as_of`` holds t.
    """
    step = int(step_minutes) * MICROS_PER_MINUTE
    age = int(max_age_min) * MICROS_PER_MINUTE
    us = F.unix_micros("ts_utc")
    lo = F.ceil(us / F.lit(step)) * F.lit(step)
    hi = F.least(F.floor((us + F.lit(age)) / F.lit(step)) * F.lit(step), F.lit(last_micros))
    times: Column = F.when(lo <= hi, F.sequence(lo, hi, F.lit(step)))
    return funding.select(
        *CANONICAL_COLUMNS, F.explode(times).alias("_t")
    ).withColumn("as_of", F.timestamp_micros("_t")).drop("_t")


def anomaly_backtest(
    funding: DataFrame,
    step_minutes: int = 60,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = DEFAULT_PERSIST_N,
) -> DataFrame:
    """Anomaly candidates at every evaluation time: as_of, series, latest row."""
    last = last_evaluation_micros(funding, step_minutes)
    if last is None:
        return funding.sparkSession.createDataFrame(
            [], "as_of timestamp, exchange string, symbol_canonical string, ts_utc timestamp, apy_norm double"
        )
    rows = rows_by_evaluation_time(funding, step_minutes, max_age_min, last)
    p = persistence_by_key(rows, ["as_of", *SERIES], abs_apy, min_vol, persist_n)
    return p.filter("persists").select(
        "as_of",
        *SERIES,
        F.col("_best.ts_utc").alias("ts_utc"),
        F.col("_best.apy_norm").alias("apy_norm"),
    )


def breakeven_history(
    funding: DataFrame,
    step_minutes: int = 60,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    taker_fee_total: float = DEFAULT_TAKER_FEE_TOTAL,
    basis_cost: float = DEFAULT_BASIS_COST,
) -> DataFrame:
    """The breakeven ranking at every evaluation time."""
    return pairs_by_evaluation_time(
        funding, step_minutes, max_age_min, taker_fee_total, basis_cost
    ).drop("binding_interval_h")


def pairs_by_evaluation_time(
    funding: DataFrame,
    step_minutes: int = 60,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    taker_fee_total: float = DEFAULT_TAKER_FEE_TOTAL,
    basis_cost: float = DEFAULT_BASIS_COST,
) -> DataFrame:
    """All columns of the breakeven ranking at every evaluation time ``as_of``."""
    last = last_evaluation_micros(funding, step_minutes)
    if last is None:
        return funding.sparkSession.createDataFrame(
            [],
            "as_of timestamp, symbol_canonical string, short_venue string, long_venue string, "
            "epoch_yield double, binding_interval_h tinyint, breakeven_epochs double",
        )
    rows = rows_by_evaluation_time(funding, step_minutes, max_age_min, last)
    latest = _latest_at(rows)
    group = ["as_of", "symbol_canonical"]
    pairs = pairs_from_extremes(extremes_by_symbol(latest, group), group)
    return breakeven_from_pairs(pairs, taker_fee_total, basis_cost, group)


def _latest_at(rows: DataFrame) -> DataFrame:
    """Newest row per (as_of, series), with as_of kept."""
    best = rows.groupBy("as_of", *SERIES).agg(F.max(preferred_row_key()).alias("_b"))
    return best.select(
        "as_of",
        *[(F.col(c) if c in SERIES else F.col(f"_b.{c}")).alias(c) for c in CANONICAL_COLUMNS],
    )
