"""Jobs for research studies: spreads over time, lead-lag, payouts, predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundingspark.operators import forecast, research
from fundingspark.plans.sequence import NAN, OBSERVATIONS_CTE
from fundingspark.sources.tables import read_funding


def spread_history_job(spark: SparkSession, data_dir: str, bucket_minutes: int = 60) -> DataFrame:
    return research.spread_history(read_funding(spark, data_dir), bucket_minutes)


def lead_lag_correlation_job(
    spark: SparkSession, data_dir: str, bucket_minutes: int = 5, max_lag: int = 6
) -> DataFrame:
    return research.lead_lag_correlation(read_funding(spark, data_dir), bucket_minutes, max_lag)


def post_payout_reversion_job(spark: SparkSession, data_dir: str, window_min: int = 10) -> DataFrame:
    return research.post_payout_reversion(read_funding(spark, data_dir), window_min)


def predicted_rate_error_job(spark: SparkSession, data_dir: str, window_min: int = 10) -> DataFrame:
    return research.predicted_rate_error(read_funding(spark, data_dir), window_min)


def payout_forecast_job(spark: SparkSession, data_dir: str, lead_minutes: int = 60) -> DataFrame:
    """Forecast rates of held-out payouts beside the rates they settled at."""
    return forecast.payout_forecast(read_funding(spark, data_dir), lead_minutes)


# --- Reference SQL (DuckDB dialect) with default parameters ---

SPREAD_HISTORY_SQL = f"""WITH {OBSERVATIONS_CTE},
b AS (SELECT *, timezone('UTC', make_timestamp((epoch_us(ts_utc) // 3600000000) * 3600000000)) AS bucket_start
      FROM obs),
last AS (SELECT exchange, symbol_canonical, bucket_start, arg_max(apy_norm, ts_utc) AS apy
         FROM b GROUP BY ALL),
l AS (SELECT * FROM last WHERE NOT {NAN.format('apy')})
SELECT bucket_start, symbol_canonical, count(*) AS venue_count,
       arg_min(exchange, (-apy, exchange)) AS venue_max, arg_min(exchange, (apy, exchange)) AS venue_min,
       max(apy) AS apy_max, min(apy) AS apy_min, max(apy) - min(apy) AS delta_apy
FROM l GROUP BY ALL HAVING count(*) >= 2"""

LEAD_LAG_CORRELATION_SQL = f"""WITH {OBSERVATIONS_CTE},
x AS (SELECT symbol_canonical, exchange, epoch_us(ts_utc) // 300000000 AS t, CASE WHEN min(apy_norm) = max(apy_norm) THEN min(apy_norm) ELSE avg(apy_norm) END AS x
      FROM obs WHERE NOT {NAN.format('apy_norm')} GROUP BY ALL),
v AS (SELECT DISTINCT symbol_canonical, exchange FROM funding),
pairs AS (SELECT a.symbol_canonical, a.exchange AS venue_a, b.exchange AS venue_b, r.k
          FROM v a JOIN v b ON a.symbol_canonical = b.symbol_canonical AND a.exchange < b.exchange,
               range(-6, 7) r(k)),
j AS (SELECT p.symbol_canonical, p.venue_a, p.venue_b, p.k, xa.x AS xa, xb.x AS xb
      FROM pairs p
      JOIN x xa ON xa.symbol_canonical = p.symbol_canonical AND xa.exchange = p.venue_a
      JOIN x xb ON xb.symbol_canonical = p.symbol_canonical AND xb.exchange = p.venue_b
                AND xb.t = xa.t + p.k),
st AS (SELECT symbol_canonical, venue_a, venue_b, k, count(*) AS n, covar_pop(xa, xb) AS c,
              stddev_pop(xa) AS sa, stddev_pop(xb) AS sb,
              min(xa) < max(xa) AND min(xb) < max(xb) AS moves FROM j GROUP BY ALL)
SELECT p.symbol_canonical, p.venue_a, p.venue_b, CAST(p.k AS INTEGER) AS lag_buckets,
       CAST(coalesce(st.n, 0) AS BIGINT) AS n_pairs,
       CASE WHEN st.n >= 3 AND st.moves THEN st.c / (st.sa * st.sb) END AS corr
FROM pairs p LEFT JOIN st USING (symbol_canonical, venue_a, venue_b, k)"""

POST_PAYOUT_REVERSION_SQL = f"""WITH {OBSERVATIONS_CTE},
payouts AS (SELECT DISTINCT exchange, symbol_canonical, next_funding_ts AS P FROM funding
            WHERE next_funding_ts IS NOT NULL),
bf AS (SELECT p.exchange, p.symbol_canonical, p.P,
              arg_max({{'r': o.funding_rate, 'a': o.apy_norm}}, o.ts_utc) AS v
       FROM payouts p JOIN obs o ON o.exchange = p.exchange AND o.symbol_canonical = p.symbol_canonical
        AND o.ts_utc >= p.P - INTERVAL 10 MINUTE AND o.ts_utc < p.P
       GROUP BY ALL),
af AS (SELECT p.exchange, p.symbol_canonical, p.P,
              arg_min({{'r': o.funding_rate, 'a': o.apy_norm}}, o.ts_utc) AS v
       FROM payouts p JOIN obs o ON o.exchange = p.exchange AND o.symbol_canonical = p.symbol_canonical
        AND o.ts_utc >= p.P AND o.ts_utc <= p.P + INTERVAL 10 MINUTE
       GROUP BY ALL)
SELECT exchange, symbol_canonical, P AS payout_ts, bf.v.r AS rate_before, af.v.r AS rate_after,
       bf.v.a AS apy_before, af.v.a AS apy_after, af.v.a - bf.v.a AS change_apy
FROM bf JOIN af USING (exchange, symbol_canonical, P)"""

HELD_OUT_PAYOUTS_SQL = f"""WITH {OBSERVATIONS_CTE},
rates AS (SELECT exchange, symbol_canonical, ts_utc, funding_rate FROM obs WHERE NOT {NAN.format('funding_rate')}),
payouts AS (SELECT DISTINCT exchange, symbol_canonical, next_funding_ts AS payout_ts,
                   next_funding_ts - INTERVAL 60 MINUTE AS known_at
            FROM funding WHERE next_funding_ts IS NOT NULL)
SELECT p.exchange, p.symbol_canonical, payout_ts, s.funding_rate AS settled_rate, l.funding_rate AS last_rate
FROM (SELECT *, payout_ts - INTERVAL 1 MICROSECOND AS just_before FROM payouts) p
ASOF JOIN rates s ON s.exchange = p.exchange AND s.symbol_canonical = p.symbol_canonical AND p.just_before >= s.ts_utc
ASOF JOIN rates l ON l.exchange = p.exchange AND l.symbol_canonical = p.symbol_canonical AND p.known_at >= l.ts_utc
WHERE s.ts_utc >= payout_ts - INTERVAL 10 MINUTE
  AND known_at >= (SELECT min(ts_utc) + (max(ts_utc) - min(ts_utc)) / 2 FROM funding)"""
"""The payouts that ``payout_forecast`` judges, without its forecasts."""

PREDICTED_RATE_ERROR_SQL = f"""WITH {OBSERVATIONS_CTE},
preds AS (SELECT exchange, symbol_canonical, next_funding_ts AS P, predicted_rate FROM obs
          WHERE predicted_rate IS NOT NULL AND next_funding_ts IS NOT NULL),
ev AS (SELECT DISTINCT exchange, symbol_canonical, P FROM preds),
realized AS (SELECT e.exchange, e.symbol_canonical, e.P, arg_min(o.funding_rate, o.ts_utc) AS realized
             FROM ev e JOIN obs o ON o.exchange = e.exchange AND o.symbol_canonical = e.symbol_canonical
              AND o.ts_utc >= e.P AND o.ts_utc <= e.P + INTERVAL 10 MINUTE
             GROUP BY ALL),
pairs AS (SELECT p.exchange, p.predicted_rate - r.realized AS err FROM preds p
          JOIN realized r USING (exchange, symbol_canonical, P)
          WHERE NOT {NAN.format('p.predicted_rate')} AND NOT {NAN.format('r.realized')})
SELECT exchange, count(*) AS n_pairs, avg(abs(err)) AS mean_abs_error, avg(err) AS mean_error
FROM pairs GROUP BY exchange"""


def venue_rate_dispersion_job(spark: SparkSession, data_dir: str, bucket_minutes: int = 60) -> DataFrame:
    return research.venue_rate_dispersion(read_funding(spark, data_dir), bucket_minutes)


def regime_transitions_job(spark: SparkSession, data_dir: str, abs_apy: float = 0.5) -> DataFrame:
    return research.regime_transitions(read_funding(spark, data_dir), abs_apy)


VENUE_RATE_DISPERSION_SQL = f"""WITH {OBSERVATIONS_CTE},
b AS (SELECT *, timezone('UTC', make_timestamp((epoch_us(ts_utc) // 3600000000) * 3600000000)) AS bucket_start
      FROM obs),
last AS (SELECT exchange, symbol_canonical, bucket_start, arg_max(apy_norm, ts_utc) AS apy
         FROM b GROUP BY ALL),
l AS (SELECT * FROM last WHERE NOT {NAN.format('apy')})
SELECT bucket_start, symbol_canonical, count(*) AS venue_count, avg(apy) AS mean_apy,
       stddev_samp(apy) AS sd_apy, min(apy) AS min_apy, max(apy) AS max_apy,
       max(apy) - min(apy) AS range_apy
FROM l GROUP BY ALL HAVING count(*) >= 2"""

REGIME_TRANSITIONS_SQL = f"""WITH {OBSERVATIONS_CTE},
r AS (SELECT exchange, symbol_canonical, ts_utc,
             CASE WHEN {NAN.format('apy_norm')} THEN NULL
                  WHEN apy_norm >= 0.5 THEN 'extreme_pos'
                  WHEN apy_norm <= -0.5 THEN 'extreme_neg' ELSE 'normal' END AS regime
      FROM obs),
p AS (SELECT exchange, regime,
             lag(regime) OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc) AS prev,
             row_number() OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc) AS i
      FROM r)
SELECT exchange, prev AS from_regime, regime AS to_regime, count(*) AS n_transitions
FROM p WHERE i > 1 AND prev IS NOT NULL AND regime IS NOT NULL GROUP BY ALL"""


def funding_basis_divergence_job(spark: SparkSession, data_dir: str, min_obs: int = 3) -> DataFrame:
    return research.funding_basis_divergence(read_funding(spark, data_dir), min_obs)


FUNDING_BASIS_DIVERGENCE_SQL = f"""WITH {OBSERVATIONS_CTE},
f AS (SELECT *, CASE WHEN index_price <> 0 THEN (mark_price - index_price) / index_price END AS basis
      FROM obs),
flagged AS (SELECT *, coalesce(NOT {NAN.format('funding_rate')} AND abs(basis) >= 0.0005
                               AND ((basis > 0 AND funding_rate < 0) OR (basis < 0 AND funding_rate > 0)),
                               false) AS d
            FROM f),
marked AS (SELECT *, d AND NOT coalesce(lag(d) OVER (PARTITION BY exchange, symbol_canonical
                                                     ORDER BY ts_utc), false) AS s
           FROM flagged),
runs AS (SELECT *, sum(CAST(s AS INTEGER)) OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
         FROM marked)
SELECT exchange, symbol_canonical, min(ts_utc) AS start_ts, max(ts_utc) AS end_ts, count(*) AS n_obs,
       avg(basis) * 1e4 AS mean_basis_bps, avg(apy_norm) AS mean_apy
FROM runs WHERE d GROUP BY exchange, symbol_canonical, run_id HAVING count(*) >= 3"""
