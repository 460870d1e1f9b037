"""Jobs for venue fees, round-trip costs, venue-fee breakeven and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundingspark.operators import carry, costs, spreads
from fundingspark.operators.recency import AsOf, history_end
from fundingspark.operators.venues import venue_fees
from fundingspark.plans.analysis import _PAIRS
from fundingspark.plans.replay import RANKED_PAIRS
from fundingspark.schema import (
    DEFAULT_ALERT_MAX_EPOCHS,
    DEFAULT_BASIS_BPS,
    DEFAULT_BASIS_COST,
    DEFAULT_MAX_AGE_MIN,
    DEFAULT_TAKER_FEE_TOTAL,
)
from fundingspark.session import new_work_dir
from fundingspark.sources.tables import read_funding, read_venues


def venue_fees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return venue_fees(read_venues(spark, data_dir))


def round_trip_cost_job(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    basis_bps: float = DEFAULT_BASIS_BPS,
) -> DataFrame:
    funding = read_funding(spark, data_dir)
    t = as_of if as_of is not None else history_end(funding)
    delta = spreads.cross_exchange_delta(funding, t, max_age_min)
    return costs.round_trip_cost(delta, venue_fees(read_venues(spark, data_dir)), basis_bps)


def breakeven_with_venue_fees_job(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    basis_bps: float = DEFAULT_BASIS_BPS,
) -> DataFrame:
    funding = read_funding(spark, data_dir)
    t = as_of if as_of is not None else history_end(funding)
    legs = spreads.leg_pairs(funding, t, max_age_min)
    return costs.breakeven_with_venue_fees(legs, venue_fees(read_venues(spark, data_dir)), basis_bps)


def breakeven_alerts_job(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    taker_fee_total: float = DEFAULT_TAKER_FEE_TOTAL,
    basis_cost: float = DEFAULT_BASIS_COST,
    max_epochs: float = DEFAULT_ALERT_MAX_EPOCHS,
    alerts_path: str | None = None,
) -> DataFrame:
    """Append alert rows to the alerts table and return this run's alerts.

    Without ``alerts_path`` a new table is made under the session's shared
    checkpoint folder.
    """
    funding = read_funding(spark, data_dir)
    t = as_of if as_of is not None else history_end(funding)
    be = spreads.breakeven_epochs(funding, t, max_age_min, taker_fee_total, basis_cost)
    alerts = costs.breakeven_alerts(be, max_epochs)
    path = alerts_path or new_work_dir(spark, "alerts")
    costs.append_alerts(alerts, path)
    return alerts


def pair_carry_pnl_job(
    spark: SparkSession, data_dir: str, hold_epochs: int = 3, step_minutes: int = 60
) -> DataFrame:
    """Realised carry of every pair of the replayed breakeven ranking, at venue fees."""
    fees = venue_fees(read_venues(spark, data_dir))
    return carry.pair_carry_pnl(read_funding(spark, data_dir), fees, hold_epochs, step_minutes)


# --- Reference SQL (DuckDB dialect), evaluated at the end of the history ---

VENUE_FEES_SQL = """
SELECT exchange, coalesce(taker_fee, CAST(0.0005 AS DOUBLE)) AS taker_fee,
       taker_fee IS NOT NULL AS is_override
FROM venues"""

_FEES = """
fees AS (SELECT exchange, taker_fee FROM venues)"""

ROUND_TRIP_COST_SQL = f"""WITH {_PAIRS}, {_FEES},
c AS (
    SELECT p.symbol_canonical, p.short_venue, p.long_venue,
           coalesce(fs.taker_fee, CAST(0.0005 AS DOUBLE)) AS fee_short,
           coalesce(fl.taker_fee, CAST(0.0005 AS DOUBLE)) AS fee_long
    FROM pairs p LEFT JOIN fees fs ON fs.exchange = p.short_venue
    LEFT JOIN fees fl ON fl.exchange = p.long_venue)
SELECT symbol_canonical, short_venue, long_venue, fee_short, fee_long,
       2.0::DOUBLE * (fee_short + fee_long) AS taker_fee_total,
       5.0::DOUBLE / 10000.0::DOUBLE AS basis_cost,
       2.0::DOUBLE * (fee_short + fee_long) + 5.0::DOUBLE / 10000.0::DOUBLE AS total_cost
FROM c"""

BREAKEVEN_WITH_VENUE_FEES_SQL = f"""WITH {_PAIRS}, {_FEES},
c AS (
    SELECT p.*, 2.0::DOUBLE * (coalesce(fs.taker_fee, CAST(0.0005 AS DOUBLE))
                             + coalesce(fl.taker_fee, CAST(0.0005 AS DOUBLE))) AS taker_fee_total
    FROM pairs p LEFT JOIN fees fs ON fs.exchange = p.short_venue
    LEFT JOIN fees fl ON fl.exchange = p.long_venue
    WHERE p.epoch_yield > 0)
SELECT symbol_canonical, short_venue, long_venue, epoch_yield, binding_interval_h, taker_fee_total,
       (taker_fee_total + 5.0::DOUBLE / 10000.0::DOUBLE) / epoch_yield AS breakeven_epochs
FROM c ORDER BY breakeven_epochs"""

PAIR_CARRY_PNL_SQL = f"""WITH {RANKED_PAIRS},
opened AS (
    SELECT make_timestamp(t) AS as_of, p.*, make_timestamp(t + 3 * binding_h * 3600000000) AS hold_end,
           2 * (coalesce(s.taker_fee, 0.0005) + coalesce(l.taker_fee, 0.0005))::DOUBLE + 0.0005 AS total_cost
    FROM pairs p LEFT JOIN venues s ON s.exchange = short_venue LEFT JOIN venues l ON l.exchange = long_venue
    WHERE epoch_yield > 0),
obs AS (SELECT exchange, symbol_canonical, timezone('UTC', ts_utc) AS ts, max(funding_rate) AS rate
        FROM funding GROUP BY ALL HAVING NOT isnan(max(funding_rate))),
payouts AS (SELECT DISTINCT exchange, symbol_canonical, timezone('UTC', next_funding_ts) AS payout
            FROM funding WHERE next_funding_ts IS NOT NULL),
paid AS (
    SELECT p.*, arg_max(rate, ts) AS rate
    FROM payouts p LEFT JOIN obs o ON o.exchange = p.exchange AND o.symbol_canonical = p.symbol_canonical
     AND ts >= payout - INTERVAL 10 MINUTE AND ts < payout
    GROUP BY ALL),
due AS (
    SELECT o.as_of, o.symbol_canonical, p.exchange = short_venue AS short, p.rate
    FROM opened o JOIN paid p ON p.symbol_canonical = o.symbol_canonical
     AND p.exchange IN (short_venue, long_venue) AND payout > as_of AND payout <= hold_end),
sums AS (
    SELECT as_of, symbol_canonical, count(rate) FILTER (short) AS n_short, count(rate) FILTER (NOT short) AS n_long,
           coalesce(sum(rate) FILTER (short), 0) - coalesce(sum(rate) FILTER (NOT short), 0) AS gross,
           count(*) - count(rate) AS unpaid
    FROM due GROUP BY ALL)
SELECT timezone('UTC', as_of) AS as_of, symbol_canonical, short_venue, long_venue,
       0.0025::DOUBLE / epoch_yield AS breakeven_epochs, timezone('UTC', hold_end) AS hold_end,
       coalesce(n_short, 0) AS payouts_short, coalesce(n_long, 0) AS payouts_long,
       coalesce(gross, 0)::DOUBLE AS gross_carry, total_cost, coalesce(gross, 0) - total_cost AS net_carry,
       coalesce(unpaid, 0) = 0 AND hold_end <= (SELECT timezone('UTC', max(ts_utc)) + INTERVAL 10 MINUTE FROM funding)
           AS complete
FROM opened LEFT JOIN sums USING (as_of, symbol_canonical)"""
