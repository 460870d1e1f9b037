"""Trading costs of a cross-venue pair, venue-specific breakeven and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.schema import (
    DEFAULT_ALERT_MAX_EPOCHS,
    DEFAULT_BASIS_BPS,
    DEFAULT_TAKER_FEE,
)


def with_leg_fees(pairs: DataFrame, fees: DataFrame, default_fee: float) -> DataFrame:
    """Attach each leg's venue taker fee; venues missing from the table pay the default.

    ``fees`` is the venue configuration: one row per configured venue,
    independent of history size, so it is broadcast to both lookups.
    """
    f = F.broadcast(fees.select("exchange", "taker_fee"))
    short = f.withColumnRenamed("exchange", "short_venue").withColumnRenamed("taker_fee", "fs")
    long_ = f.withColumnRenamed("exchange", "long_venue").withColumnRenamed("taker_fee", "fl")
    return (
        pairs.join(short, "short_venue", "left")
        .join(long_, "long_venue", "left")
        .withColumn("fee_short", F.coalesce("fs", F.lit(float(default_fee))))
        .withColumn("fee_long", F.coalesce("fl", F.lit(float(default_fee))))
        .withColumn("taker_fee_total", F.lit(2.0) * (F.col("fee_short") + F.col("fee_long")))
    )


def round_trip_cost(
    delta: DataFrame,
    fees: DataFrame,
    basis_bps: float = DEFAULT_BASIS_BPS,
    default_fee: float = DEFAULT_TAKER_FEE,
) -> DataFrame:
    """Four taker fees at each leg's venue rate plus the basis cost, per pair.

    ``delta`` carries ``venue_max`` (short leg) and ``venue_min`` (long leg).
    """
    pairs = delta.select(
        "symbol_canonical",
        F.col("venue_max").alias("short_venue"),
        F.col("venue_min").alias("long_venue"),
    )
    basis = F.lit(float(basis_bps)) / F.lit(10000.0)
    return with_leg_fees(pairs, fees, default_fee).select(
        "symbol_canonical",
        "short_venue",
        "long_venue",
        "fee_short",
        "fee_long",
        "taker_fee_total",
        basis.alias("basis_cost"),
        (F.col("taker_fee_total") + basis).alias("total_cost"),
    )


def breakeven_with_venue_fees(
    legs: DataFrame,
    fees: DataFrame,
    basis_bps: float = DEFAULT_BASIS_BPS,
    default_fee: float = DEFAULT_TAKER_FEE,
) -> DataFrame:
    """Breakeven epochs per pair with each leg's own venue fee; soonest first."""
    pairs = legs.filter(F.col("epoch_yield") > 0)
    basis = F.lit(float(basis_bps)) / F.lit(10000.0)
    return (
        with_leg_fees(pairs, fees, default_fee)
        .select(
            "symbol_canonical",
            "short_venue",
            "long_venue",
            "epoch_yield",
            "binding_interval_h",
            "taker_fee_total",
            F.try_divide(F.col("taker_fee_total") + basis, F.col("epoch_yield")).alias(
                "breakeven_epochs"
            ),
        )
        .orderBy(F.col("breakeven_epochs").asc_nulls_last())
    )


def breakeven_alerts(
    breakeven: DataFrame, max_epochs: float = DEFAULT_ALERT_MAX_EPOCHS
) -> DataFrame:
    """Notification rows for pairs repaying their costs within max_epochs."""
    kept = breakeven.filter(F.col("breakeven_epochs") <= F.lit(float(max_epochs)))
    return kept.select(
        "symbol_canonical",
        "short_venue",
        "long_venue",
        "epoch_yield",
        "breakeven_epochs",
        F.format_string("Funding spread on %s", F.col("symbol_canonical")).alias("title"),
        F.format_string(
            "Short %s / long %s: costs repaid in %.2f funding epochs (yield %.6f per epoch)",
            F.col("short_venue"),
            F.col("long_venue"),
            F.col("breakeven_epochs"),
            F.col("epoch_yield"),
        ).alias("message"),
        F.lit(0).cast("int").alias("priority"),
    )


def append_alerts(alerts: DataFrame, path: str) -> None:
    """Append alert rows to the alerts table at ``path`` (Parquet)."""
    alerts.withColumn("raised_at", F.current_timestamp()).write.mode("append").parquet(path)
