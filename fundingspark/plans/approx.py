"""Jobs for sketch-based summaries of the history and the landed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundingspark.operators import approx
from fundingspark.sources.tables import read_feed_ticks, read_funding


def approx_symbols_per_venue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_symbols_per_venue(read_funding(spark, data_dir))


def approx_apy_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_apy_quantiles(read_funding(spark, data_dir))


def approx_heavy_series_job(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    return approx.approx_heavy_series(read_funding(spark, data_dir), share)


def approx_latency_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_latency_quantiles(read_feed_ticks(spark, data_dir))


APPROX_HEAVY_SERIES_SQL = """
WITH c AS (SELECT exchange, symbol_canonical, count(*) AS rows_est FROM funding GROUP BY ALL)
SELECT * FROM c WHERE rows_est >= 0.02 * (SELECT count(*) FROM funding)"""
