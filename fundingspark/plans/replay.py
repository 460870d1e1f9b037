"""Jobs replaying anomaly detection and the breakeven ranking through history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundingspark.operators import replay
from fundingspark.sources.tables import read_funding


def anomaly_backtest_job(spark: SparkSession, data_dir: str, step_minutes: int = 60) -> DataFrame:
    return replay.anomaly_backtest(read_funding(spark, data_dir), step_minutes)


def breakeven_history_job(spark: SparkSession, data_dir: str, step_minutes: int = 60) -> DataFrame:
    return replay.breakeven_history(read_funding(spark, data_dir), step_minutes)


# --- Reference SQL (DuckDB dialect), hourly evaluation times, default parameters ---

_GRID_FRESH = """
bounds AS (SELECT epoch_us(min(ts_utc)) AS lo, epoch_us(max(ts_utc)) AS hi FROM funding),
grid AS (SELECT r.t FROM bounds,
         range(((lo + 3599999999) // 3600000000) * 3600000000,
               ((hi + 3599999999) // 3600000000) * 3600000000 + 1, 3600000000) r(t)),
fresh AS (SELECT g.t, f.* FROM grid g JOIN funding f
          ON epoch_us(f.ts_utc) >= g.t - 300000000 AND epoch_us(f.ts_utc) <= g.t),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY t, exchange, symbol_canonical
        ORDER BY ts_utc DESC, funding_rate DESC, funding_interval_h DESC,
                 predicted_rate DESC NULLS LAST, next_funding_ts DESC NULLS LAST,
                 mark_price DESC NULLS LAST, index_price DESC NULLS LAST,
                 open_interest_usd DESC NULLS LAST, volume_24h_usd DESC NULLS LAST,
                 apy_norm DESC NULLS LAST) AS rn
    FROM fresh)"""

ANOMALY_BACKTEST_SQL = f"""WITH {_GRID_FRESH},
extreme AS (SELECT t, exchange, symbol_canonical, count_if(
    rn <= 3 AND volume_24h_usd >= 2000000 AND (apy_norm >= 0.5 OR apy_norm <= -0.5)) AS hits FROM ranked GROUP BY ALL)
SELECT timezone('UTC', make_timestamp(t)) AS as_of, exchange, symbol_canonical, ts_utc, apy_norm
FROM ranked JOIN extreme USING (t, exchange, symbol_canonical) WHERE rn = 1 AND hits = 3"""

RANKED_PAIRS = f"""{_GRID_FRESH},
latest AS (SELECT * FROM ranked WHERE rn = 1 AND NOT (CAST(apy_norm AS VARCHAR) IN ('nan', '-nan'))),
legs AS (
    SELECT t, symbol_canonical,
           arg_min({{'venue': exchange, 'rate': funding_rate, 'h': funding_interval_h}}, (-apy_norm, exchange)) AS hi,
           arg_min({{'venue': exchange, 'rate': funding_rate, 'h': funding_interval_h}}, (apy_norm, exchange)) AS lo
    FROM latest GROUP BY ALL HAVING count(*) > 1),
pairs AS (SELECT t, symbol_canonical, hi.venue AS short_venue, lo.venue AS long_venue,
                 (hi.rate / hi.h - lo.rate / lo.h) * least(hi.h, lo.h) AS epoch_yield,
                 least(hi.h, lo.h) AS binding_h FROM legs)"""

BREAKEVEN_HISTORY_SQL = f"""WITH {RANKED_PAIRS}
SELECT timezone('UTC', make_timestamp(t)) AS as_of, symbol_canonical, short_venue, long_venue, epoch_yield,
       (CAST(0.002 AS DOUBLE) + CAST(0.0005 AS DOUBLE)) / epoch_yield AS breakeven_epochs
FROM pairs WHERE epoch_yield > 0"""
