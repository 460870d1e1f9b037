"""Persistent funding anomalies over the newest fresh observations.

A series is an anomaly candidate when each of its newest ``persist_n`` fresh
observations shows an extreme annualised rate (|apy_norm| >= abs_apy) with
enough 24 h volume.  Time gaps and sign flips do not matter; fewer rows fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.functions.columns import basis_bps, clears_thresholds, preferred_row_key, volume_or_zero
from fundingspark.operators.recency import (
    SERIES,
    AsOf,
    fresh_rows,
    rank_within_series,
    recent_observations,
)
from fundingspark.schema import (
    CANONICAL_COLUMNS,
    DEFAULT_ABS_APY,
    DEFAULT_BASIS_BPS,
    DEFAULT_MAX_AGE_MIN,
    DEFAULT_MIN_VOL,
    DEFAULT_PERSIST_N,
)


def persistence_by_key(
    fresh: DataFrame, keys: list[str], abs_apy: float, min_vol: float, persist_n: int
) -> DataFrame:
    """Per key: whether its newest persist_n fresh rows persist, and its newest row.

    One shuffle by key: the ranked top rows are aggregated on the window's
    own partitioning.
    """
    top = rank_within_series(fresh, persist_n, keys)
    passing = F.count_if(clears_thresholds(abs_apy, min_vol))
    return top.groupBy(*keys).agg(
        (passing == F.lit(int(persist_n))).alias("persists"), F.max(preferred_row_key()).alias("_best")
    )


def _persistence(
    funding: DataFrame,
    as_of: AsOf,
    max_age_min: int,
    abs_apy: float,
    min_vol: float,
    persist_n: int,
) -> DataFrame:
    fresh = fresh_rows(funding, as_of, max_age_min).select(*CANONICAL_COLUMNS)
    return persistence_by_key(fresh, SERIES, abs_apy, min_vol, persist_n)


def _latest_columns() -> list:
    return [
        (F.col(c) if c in SERIES else F.col(f"_best.{c}")).alias(c) for c in CANONICAL_COLUMNS
    ]


def persistent_keys(
    funding: DataFrame,
    as_of: AsOf = None,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = DEFAULT_PERSIST_N,
) -> DataFrame:
    """Series whose newest persist_n fresh rows all clear both thresholds."""
    p = _persistence(funding, as_of, max_age_min, abs_apy, min_vol, persist_n)
    return p.filter("persists").select(*SERIES)


def qualified_latest(
    funding: DataFrame,
    as_of: AsOf = None,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = DEFAULT_PERSIST_N,
) -> DataFrame:
    """The latest fresh row of every persisting series, unordered.

    The newest row is carried through the persistence aggregate, so no
    second scan or join against ``latest_funding`` is needed.
    """
    p = _persistence(funding, as_of, max_age_min, abs_apy, min_vol, persist_n)
    return p.filter("persists").select(*_latest_columns())


def anomaly_candidates(
    funding: DataFrame,
    as_of: AsOf = None,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = DEFAULT_PERSIST_N,
) -> DataFrame:
    """Persisting series' latest rows, most extreme |apy_norm| first (NaN first)."""
    return qualified_latest(funding, as_of, max_age_min, abs_apy, min_vol, persist_n).orderBy(
        F.abs("apy_norm").desc()
    )


def basis_anomalies(
    funding: DataFrame,
    as_of: AsOf = None,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    min_basis_bps: float = DEFAULT_BASIS_BPS,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = DEFAULT_PERSIST_N,
) -> DataFrame:
    """Liquid series whose mark price stayed away from the index, widest basis first.

    The newest persist_n fresh rows must all have a known basis of at least
    min_basis_bps either way and enough volume.  The basis is unknown when a
    price is missing, not finite or not above zero.
    """
    recent = recent_observations(funding, as_of, max_age_min, persist_n).withColumn(
        "basis_bps", basis_bps("mark_price", "index_price")
    )
    volume = F.nanvl(volume_or_zero(), F.lit(0.0))
    wide = (F.abs("basis_bps") >= F.lit(float(min_basis_bps))) & (volume >= F.lit(float(min_vol)))
    shown = F.struct("ts_utc", "mark_price", "index_price", "basis_bps", "apy_norm")
    series = recent.groupBy(*SERIES).agg(
        F.count_if(wide).alias("_wide"), F.min_by(shown, "rn").alias("_newest")
    )
    return (
        series.filter(F.col("_wide") == F.lit(int(persist_n)))
        .select(*SERIES, "_newest.*")
        .orderBy(F.abs("basis_bps").desc())
    )
