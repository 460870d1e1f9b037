"""Venue configuration: enabled venues and taker fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.schema import DEFAULT_TAKER_FEE


def enabled_venues(venues: DataFrame) -> list[str]:
    """Slugs of enabled venues in presentation order.

    The configuration table is small and fixed (one row per configured
    venue), so its slugs are read once to become a literal scan filter.
    """
    rows = venues.filter(F.col("enabled")).orderBy("list_order", "exchange").select("exchange")
    return [r["exchange"] for r in rows.collect()]


def venue_fees(venues: DataFrame, default_fee: float = DEFAULT_TAKER_FEE) -> DataFrame:
    """Every configured venue's taker fee: its override when set, else the default."""
    return venues.select(
        "exchange",
        F.coalesce(F.col("taker_fee"), F.lit(float(default_fee))).alias("taker_fee"),
        F.col("taker_fee").isNotNull().alias("is_override"),
    )
