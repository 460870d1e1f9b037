"""Jobs over the live snapshot: legs, spreads, percent view, summary, symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundingspark.operators import live
from fundingspark.operators.recency import AsOf, history_end
from fundingspark.operators.venues import enabled_venues
from fundingspark.schema import (
    DEFAULT_LEG_MIN_ABS_APY,
    DEFAULT_LEG_MIN_OI,
    DEFAULT_LEG_MIN_VOLUME,
    DEFAULT_MIN_DELTA_APY,
)
from fundingspark.sources.tables import read_funding, read_venues


def snapshot_job(
    spark: SparkSession, data_dir: str, venues: list[str] | None = None, as_of: AsOf = None
) -> DataFrame:
    if venues is None:
        venues = enabled_venues(read_venues(spark, data_dir))
    return live.live_snapshot(read_funding(spark, data_dir), venues, as_of)


def liquid_legs_job(
    spark: SparkSession,
    data_dir: str,
    venues: list[str] | None = None,
    as_of: AsOf = None,
    min_volume: float = DEFAULT_LEG_MIN_VOLUME,
    min_oi: float = DEFAULT_LEG_MIN_OI,
    min_abs_apy: float = DEFAULT_LEG_MIN_ABS_APY,
) -> DataFrame:
    return live.liquid_legs(snapshot_job(spark, data_dir, venues, as_of), min_volume, min_oi, min_abs_apy)


def live_spreads_job(
    spark: SparkSession,
    data_dir: str,
    venues: list[str] | None = None,
    as_of: AsOf = None,
    min_volume: float = DEFAULT_LEG_MIN_VOLUME,
    min_oi: float = DEFAULT_LEG_MIN_OI,
    min_abs_apy: float = DEFAULT_LEG_MIN_ABS_APY,
    min_delta_apy: float = DEFAULT_MIN_DELTA_APY,
) -> DataFrame:
    snap = snapshot_job(spark, data_dir, venues, as_of)
    return live.live_spreads(snap, min_volume, min_oi, min_abs_apy, min_delta_apy)


def percent_view_job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return live.percent_view(live_spreads_job(spark, data_dir, **params))


def snapshot_summary_job(
    spark: SparkSession, data_dir: str, venues: list[str] | None = None, as_of: AsOf = None
) -> DataFrame:
    funding = read_funding(spark, data_dir)
    t = as_of if as_of is not None else history_end(funding)
    if venues is None:
        venues = enabled_venues(read_venues(spark, data_dir))
    return live.snapshot_summary(live.live_snapshot(funding, venues, t), t)


def list_symbols_job(
    spark: SparkSession, data_dir: str, venues: list[str] | None = None, as_of: AsOf = None
) -> DataFrame:
    return live.list_symbols(snapshot_job(spark, data_dir, venues, as_of))


# --- Reference SQL (DuckDB dialect) with default venues and no as_of bound ---

NAN = "CAST({} AS VARCHAR) IN ('nan', '-nan')"

SNAPSHOT_CTE = """
listed AS (SELECT exchange FROM venues WHERE enabled),
newest AS (SELECT exchange, max(ts_utc) AS m FROM funding
           WHERE exchange IN (SELECT exchange FROM listed) GROUP BY exchange),
snap AS (SELECT f.* FROM funding f JOIN newest n ON f.exchange = n.exchange AND f.ts_utc = n.m)"""

_COLS = (
    "ts_utc, exchange, symbol_canonical, funding_rate, funding_interval_h, predicted_rate, "
    "next_funding_ts, mark_price, index_price, open_interest_usd, volume_24h_usd, apy_norm"
)

LEGS_CTE = (
    SNAPSHOT_CTE
    + f""",
legs AS (
    SELECT * FROM snap
    WHERE (CASE WHEN volume_24h_usd IS NULL OR {NAN.format('volume_24h_usd')} THEN 0
                ELSE volume_24h_usd END) >= 2000000
      AND (CASE WHEN open_interest_usd IS NULL OR {NAN.format('open_interest_usd')} THEN 0
                ELSE open_interest_usd END) >= 1000000
      AND NOT {NAN.format('apy_norm')} AND abs(apy_norm) >= 0.3)"""
)

LIQUID_LEGS_SQL = f"WITH {LEGS_CTE} SELECT {_COLS} FROM legs"

SPREADS_CTE = (
    LEGS_CTE
    + """,
paired AS (
    SELECT symbol_canonical AS symbol, count(*) AS n,
           arg_min({'ex': exchange, 'apy': apy_norm, 'vol': volume_24h_usd,
                    'oi': open_interest_usd, 'h': funding_interval_h},
                   (-apy_norm, exchange, -funding_rate)) AS hi,
           arg_min({'ex': exchange, 'apy': apy_norm, 'vol': volume_24h_usd,
                    'oi': open_interest_usd, 'h': funding_interval_h},
                   (apy_norm, exchange, -funding_rate)) AS lo
    FROM legs GROUP BY symbol_canonical),
spreads AS (
    SELECT symbol, hi.ex AS short_venue, lo.ex AS long_venue, hi.apy AS apy_short,
           lo.apy AS apy_long, hi.apy - lo.apy AS delta_apy, hi.vol AS vol24h_short,
           lo.vol AS vol24h_long, hi.oi AS oi_short, lo.oi AS oi_long,
           hi.h AS interval_short_h, lo.h AS interval_long_h
    FROM paired WHERE n >= 2 AND hi.apy - lo.apy >= 0.5)"""
)

LIVE_SPREADS_SQL = f"WITH {SPREADS_CTE} SELECT * FROM spreads ORDER BY delta_apy DESC"

PERCENT_VIEW_SQL = f"""WITH {SPREADS_CTE}
SELECT symbol, short_venue, long_venue,
       round_even(apy_short * 100 * 10, 0) / 10 AS apy_short,
       round_even(apy_long * 100 * 10, 0) / 10 AS apy_long,
       round_even(delta_apy * 100 * 10, 0) / 10 AS delta_apy,
       vol24h_short, vol24h_long, oi_short, oi_long, interval_short_h, interval_long_h
FROM spreads ORDER BY spreads.delta_apy DESC"""

SNAPSHOT_SUMMARY_SQL = """
WITH params AS (SELECT max(ts_utc) AS as_of FROM funding),
listed AS (SELECT exchange FROM venues WHERE enabled),
upto AS (SELECT f.* FROM funding f, params p WHERE f.ts_utc <= p.as_of),
newest AS (SELECT exchange, max(ts_utc) AS m FROM upto
           WHERE exchange IN (SELECT exchange FROM listed) GROUP BY exchange),
snap AS (SELECT u.* FROM upto u JOIN newest n ON u.exchange = n.exchange AND u.ts_utc = n.m)
SELECT count(*) AS n_rows, count(DISTINCT exchange) AS n_venues,
       (epoch_us(any_value(p.as_of)) - epoch_us(max(ts_utc))) / 1e6 AS age_seconds
FROM snap, params p"""

LIST_SYMBOLS_SQL = f"WITH {SNAPSHOT_CTE} SELECT DISTINCT symbol_canonical FROM snap ORDER BY 1"
