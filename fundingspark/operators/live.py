"""Live snapshot and tradable spreads between venues.

The live snapshot holds, for each chosen venue, the rows of its newest poll.
Legs are gated for liquidity and size *before* pairing, so the best raw
venue may be replaced by a more liquid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.functions.columns import (
    liquidity_or_zero,
    round_half_even_tenth_percent,
    utc_date,
)
from fundingspark.operators.recency import AsOf, as_of_literal, until
from fundingspark.schema import (
    CANONICAL_COLUMNS,
    DEFAULT_LEG_MIN_ABS_APY,
    DEFAULT_LEG_MIN_OI,
    DEFAULT_LEG_MIN_VOLUME,
    DEFAULT_MIN_DELTA_APY,
    PARTITION_COLUMNS,
)

SPREAD_COLUMNS = [
    "symbol",
    "short_venue",
    "long_venue",
    "apy_short",
    "apy_long",
    "delta_apy",
    "vol24h_short",
    "vol24h_long",
    "oi_short",
    "oi_long",
    "interval_short_h",
    "interval_long_h",
]


def live_snapshot(funding: DataFrame, venues: list[str], as_of: AsOf = None) -> DataFrame:
    """For each listed venue, its rows at its greatest ts_utc <= as_of; copies kept.

    The newest time of each venue is read first, at most one value per listed
    venue.  The snapshot then filters on these constants, so that the scan
    leaves out all other days and row groups.
    """
    rows = until(funding, as_of).filter(F.col("exchange").isin(list(venues)))
    newest = rows.groupBy("exchange").agg(F.max(F.unix_micros("ts_utc")).alias("t")).collect()
    stored_by_day = set(PARTITION_COLUMNS).issubset(funding.columns)
    wanted = F.lit(False)
    for venue, micros in newest:
        time = F.timestamp_micros(F.lit(micros))
        poll = (F.col("exchange") == venue) & (F.col("ts_utc") == time)
        if stored_by_day:
            poll = poll & (F.make_date("year", "month", "day") == utc_date(time))
        wanted = wanted | poll
    return rows.filter(wanted).select(*CANONICAL_COLUMNS)


def liquid_legs(
    snapshot: DataFrame,
    min_volume: float = DEFAULT_LEG_MIN_VOLUME,
    min_oi: float = DEFAULT_LEG_MIN_OI,
    min_abs_apy: float = DEFAULT_LEG_MIN_ABS_APY,
) -> DataFrame:
    """Snapshot rows passing every active leg gate; a gate <= 0 is off."""
    out = snapshot
    if min_volume > 0:
        out = out.filter(liquidity_or_zero("volume_24h_usd") >= F.lit(float(min_volume)))
    if min_oi > 0:
        out = out.filter(liquidity_or_zero("open_interest_usd") >= F.lit(float(min_oi)))
    if min_abs_apy > 0:
        out = out.filter(
            ~F.isnan("apy_norm") & (F.abs("apy_norm") >= F.lit(float(min_abs_apy)))
        )
    return out


def _leg(sign: int):
    apy = F.col("apy_norm")
    return F.min(
        F.when(
            ~F.isnan(apy),
            F.struct(
                (apy * F.lit(float(sign))).alias("k"),
                F.col("exchange"),
                (-F.col("funding_rate")).alias("neg_rate"),
                apy.alias("apy"),
                F.col("volume_24h_usd").alias("vol"),
                F.col("open_interest_usd").alias("oi"),
                F.col("funding_interval_h").alias("h"),
            ),
        )
    )


def pair_legs(legs: DataFrame, min_delta_apy: float = DEFAULT_MIN_DELTA_APY) -> DataFrame:
    """Per symbol with two or more gated rows: highest-APY short, lowest-APY long.

    Rows count, not venues.  Ties go to the smallest exchange, then the
    higher funding rate.  One partial aggregate per symbol; widest first.
    """
    g = legs.groupBy("symbol_canonical").agg(
        F.count(F.lit(1)).alias("n"), _leg(-1).alias("hi"), _leg(1).alias("lo")
    )
    out = g.filter((F.col("n") >= 2) & F.col("hi").isNotNull()).select(
        F.col("symbol_canonical").alias("symbol"),
        F.col("hi.exchange").alias("short_venue"),
        F.col("lo.exchange").alias("long_venue"),
        F.col("hi.apy").alias("apy_short"),
        F.col("lo.apy").alias("apy_long"),
        (F.col("hi.apy") - F.col("lo.apy")).alias("delta_apy"),
        F.col("hi.vol").alias("vol24h_short"),
        F.col("lo.vol").alias("vol24h_long"),
        F.col("hi.oi").alias("oi_short"),
        F.col("lo.oi").alias("oi_long"),
        F.col("hi.h").alias("interval_short_h"),
        F.col("lo.h").alias("interval_long_h"),
    )
    if min_delta_apy > 0:
        out = out.filter(F.col("delta_apy") >= F.lit(float(min_delta_apy)))
    return out.orderBy(F.col("delta_apy").desc())


def live_spreads(
    snapshot: DataFrame,
    min_volume: float = DEFAULT_LEG_MIN_VOLUME,
    min_oi: float = DEFAULT_LEG_MIN_OI,
    min_abs_apy: float = DEFAULT_LEG_MIN_ABS_APY,
    min_delta_apy: float = DEFAULT_MIN_DELTA_APY,
) -> DataFrame:
    """Gate the snapshot's legs, pair the extremes, keep tradable spreads."""
    return pair_legs(liquid_legs(snapshot, min_volume, min_oi, min_abs_apy), min_delta_apy)


def percent_view(spreads: DataFrame) -> DataFrame:
    """APY columns as percent with one decimal, exact halves to even."""
    return spreads.withColumns(
        {c: round_half_even_tenth_percent(c) for c in ("apy_short", "apy_long", "delta_apy")}
    )


def snapshot_summary(snapshot: DataFrame, as_of: AsOf) -> DataFrame:
    """Exactly one row: rows, distinct venues, seconds since the newest row."""
    newest = F.max("ts_utc")
    age = (F.unix_micros(as_of_literal(as_of)) - F.unix_micros(newest)).cast("double") / F.lit(1e6)
    return snapshot.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("exchange").alias("n_venues"),
        age.alias("age_seconds"),
    )


def list_symbols(snapshot: DataFrame) -> DataFrame:
    """Sorted distinct symbols of a snapshot."""
    return snapshot.select("symbol_canonical").distinct().orderBy("symbol_canonical")
