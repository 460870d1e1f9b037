"""Jobs for per-series sequential analyses over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundingspark.operators import sequence
from fundingspark.schema import DEFAULT_ABS_APY, DEFAULT_MIN_VOL, DEFAULT_PERSIST_N
from fundingspark.sources.tables import read_funding


def interval_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.interval_changes(read_funding(spark, data_dir))


def anomaly_episodes_job(
    spark: SparkSession,
    data_dir: str,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
) -> DataFrame:
    return sequence.anomaly_episodes(read_funding(spark, data_dir), abs_apy, min_vol)


def top_anomalous_series_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
) -> DataFrame:
    episodes = sequence.anomaly_episodes(read_funding(spark, data_dir), abs_apy, min_vol)
    return sequence.top_anomalous_series(episodes, k)


def anomaly_alerts_job(
    spark: SparkSession,
    data_dir: str,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
    persist_n: int = DEFAULT_PERSIST_N,
) -> DataFrame:
    return sequence.anomaly_alerts(read_funding(spark, data_dir), abs_apy, min_vol, persist_n)


def reversion_ar1_fit_job(spark: SparkSession, data_dir: str, min_pairs: int = 30) -> DataFrame:
    return sequence.reversion_ar1_fit(read_funding(spark, data_dir), min_pairs)


# --- Reference SQL (DuckDB dialect) with default parameters ---

NAN = "(CAST({} AS VARCHAR) IN ('nan', '-nan'))"

OBSERVATIONS_CTE = """
obs AS (
    SELECT * FROM funding
    QUALIFY row_number() OVER (
        PARTITION BY exchange, symbol_canonical, ts_utc
        ORDER BY funding_rate DESC, funding_interval_h DESC, predicted_rate DESC NULLS LAST,
                 next_funding_ts DESC NULLS LAST, mark_price DESC NULLS LAST,
                 index_price DESC NULLS LAST, open_interest_usd DESC NULLS LAST,
                 volume_24h_usd DESC NULLS LAST, apy_norm DESC NULLS LAST) = 1)"""

RUNS_CTE = (
    OBSERVATIONS_CTE
    + f""",
flagged AS (
    SELECT *, (NOT {NAN.format('apy_norm')} AND abs(apy_norm) >= 0.5
               AND coalesce(volume_24h_usd, 0) >= 2000000) AS hot
    FROM obs),
marked AS (
    SELECT *, hot AND NOT coalesce(lag(hot) OVER (PARTITION BY exchange, symbol_canonical
                                                  ORDER BY ts_utc), false) AS is_start
    FROM flagged),
runs AS (
    SELECT *, sum(CAST(is_start AS INTEGER)) OVER (
               PARTITION BY exchange, symbol_canonical ORDER BY ts_utc
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM marked),
episodes AS (
    SELECT exchange, symbol_canonical, min(ts_utc) AS start_ts, max(ts_utc) AS end_ts,
           count(*) AS n_obs, max(abs(apy_norm)) AS peak_abs_apy,
           arg_min(ts_utc, (-abs(apy_norm), ts_utc)) AS peak_ts
    FROM runs WHERE hot GROUP BY exchange, symbol_canonical, run_id)"""
)

INTERVAL_CHANGES_SQL = f"""WITH {OBSERVATIONS_CTE},
p AS (SELECT exchange, symbol_canonical, ts_utc, funding_interval_h AS new_h,
             lag(funding_interval_h) OVER (PARTITION BY exchange, symbol_canonical
                                           ORDER BY ts_utc) AS old_h
      FROM obs)
SELECT exchange, symbol_canonical, ts_utc, old_h, new_h FROM p
WHERE old_h IS NOT NULL AND old_h <> new_h"""

ANOMALY_EPISODES_SQL = f"""WITH {RUNS_CTE}
SELECT exchange, symbol_canonical, start_ts, end_ts, n_obs, peak_abs_apy, peak_ts FROM episodes"""

TOP_ANOMALOUS_SERIES_SQL = f"""WITH {RUNS_CTE},
s AS (SELECT exchange, symbol_canonical, CAST(sum(n_obs) AS BIGINT) AS anomalous_obs,
             count(*) AS n_runs FROM episodes GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY anomalous_obs DESC, exchange, symbol_canonical)
               AS INTEGER) AS rank
FROM s QUALIFY rank <= 20"""

ANOMALY_ALERTS_SQL = f"""WITH {RUNS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY exchange, symbol_canonical, run_id
                                        ORDER BY ts_utc) AS k,
                  min(ts_utc) OVER (PARTITION BY exchange, symbol_canonical, run_id) AS start_ts
           FROM runs WHERE hot)
SELECT exchange, symbol_canonical, start_ts AS run_start_ts, ts_utc AS alert_ts, apy_norm
FROM ranked WHERE k = 3"""

REVERSION_AR1_FIT_SQL = f"""WITH {OBSERVATIONS_CTE},
p AS (SELECT exchange, symbol_canonical,
             lag(apy_norm) OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc) AS x,
             apy_norm AS y,
             row_number() OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc) AS i
      FROM obs),
pairs AS (SELECT * FROM p WHERE i > 1 AND NOT {NAN.format('x')} AND NOT {NAN.format('y')}),
fit AS (SELECT exchange, symbol_canonical, count(*) AS n_pairs, var_pop(x) AS vx,
               covar_pop(x, y) AS cxy, avg(x) AS mx, avg(y) AS my
        FROM pairs GROUP BY ALL HAVING count(*) >= 30),
b AS (SELECT *, CASE WHEN vx > 0 THEN cxy / vx END AS b FROM fit)
SELECT exchange, symbol_canonical, n_pairs, my - b * mx AS a, b,
       CASE WHEN b > 0 AND b < 1 THEN ln(0.5) / ln(b) END AS half_life_obs
FROM b"""


def anomaly_half_life_job(
    spark: SparkSession,
    data_dir: str,
    abs_apy: float = DEFAULT_ABS_APY,
    min_vol: float = DEFAULT_MIN_VOL,
) -> DataFrame:
    return sequence.anomaly_half_life(read_funding(spark, data_dir), abs_apy, min_vol)


ANOMALY_HALF_LIFE_SQL = f"""WITH {RUNS_CTE},
h AS (SELECT e.exchange, e.symbol_canonical, e.start_ts, min(o.ts_utc) AS half_ts
      FROM episodes e JOIN obs o ON o.exchange = e.exchange
       AND o.symbol_canonical = e.symbol_canonical AND o.ts_utc > e.peak_ts
       AND NOT {NAN.format('o.apy_norm')} AND abs(o.apy_norm) <= e.peak_abs_apy / 2
      GROUP BY ALL)
SELECT e.exchange, e.symbol_canonical, e.start_ts, e.peak_ts, e.peak_abs_apy, h.half_ts,
       (epoch_us(h.half_ts) - epoch_us(e.peak_ts)) / 60e6 AS half_life_minutes
FROM episodes e LEFT JOIN h USING (exchange, symbol_canonical, start_ts)"""


def anomaly_persistence_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from fundingspark.operators.model import anomaly_persistence_predictions

    return anomaly_persistence_predictions(read_funding(spark, data_dir))
