"""Typed readers for the landed tables of a data folder.

A data folder holds one Parquet data set per table: ``funding`` (observation
history), ``feed_ticks`` (landed venue payloads), ``collector_polls`` (the
collectors' poll log), ``markets`` (venue market catalogue) and ``venues``
(venue configuration).  Every read supplies the
schema, so nothing is inferred and a scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundingspark.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funding")


def read_feed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_ticks")


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")


def read_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venues")


def read_collector_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collector_polls")
