"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT = 64 * 1024 * 1024
"""Bytes that one broadcast may take; larger sides are joined by shuffling."""

SPACES = r"\x20\x09-\x0D"
"""White space between words, as the inside of a character class."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its counted rows fit the limit, else return it as it is."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def labelled(documents: DataFrame, labels: DataFrame, column: str, *keep: str) -> DataFrame:
    """The columns ``keep`` of documents that have a label, with it as ``column``.

    Repeated labels of one document count as their greatest value; null ids and null labels
    match nothing.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(column).alias(column))
    )
    return documents.select("doc_id", *keep).join(broadcast_if_small(known, 48), "doc_id")


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null or blank texts."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{SPACES}]+"))


def constant_array(values: list[float]) -> Column:
    """Numbers as one array literal, which a plan holds once however many they are."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")
