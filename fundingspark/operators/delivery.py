"""Delivery health of collector shards, from their poll log and the landed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundingspark.functions.columns import seconds_between, utc_date
from fundingspark.operators.ingest import latency_s

SHARD = ["shard_id", "host", "exchange"]


def polls_with_payloads(polls: DataFrame, feed_ticks: DataFrame) -> DataFrame:
    """Each distinct poll, with ``entries_landed`` and ``latency_s`` of its payload if one landed.

    Of the payloads only the keys of the rate entries are read, to count them.
    """
    landed = feed_ticks.select(
        "tick_id",
        F.coalesce(F.greatest(F.size("rates.key"), F.lit(0)), F.lit(0)).alias("entries_landed"),
        latency_s().alias("latency_s"),
    ).dropDuplicates(["tick_id"])
    return polls.dropDuplicates(["tick_id"]).join(landed, "tick_id", "left")


def shard_delivery_health(
    polls: DataFrame, feed_ticks: DataFrame, late_after_s: float = 60.0
) -> DataFrame:
    """Per shard, host and venue: failed polls, lost, cut-short and late payloads, longest silence.

    Silences are measured within each day first and then between days, so a
    busy shard is spread over as many tasks as it has days.
    """
    joined = polls_with_payloads(polls, feed_ticks).withColumn("_day", utc_date("started_at"))
    landed = F.col("entries_landed").isNotNull()
    by_day = Window.partitionBy(*SHARD, "_day").orderBy("_landed_at")
    timed = joined.withColumn("_landed_at", F.when(landed, F.col("started_at"))).withColumn(
        "_gap", seconds_between(F.lag("_landed_at").over(by_day), F.col("_landed_at"))
    )
    days = timed.groupBy(*SHARD, "_day").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(landed).alias("n_landed"),
        F.count_if((F.col("status") == "ok") & ~landed).alias("n_lost"),
        F.count_if(F.col("entries_landed") < F.col("entries_sent")).alias("n_short"),
        F.count_if(F.col("latency_s") > F.lit(float(late_after_s))).alias("n_late"),
        F.sum("latency_s").alias("_latency"),
        F.max("_gap").alias("_gap"),
        F.min("_landed_at").alias("_first"),
        F.max("_landed_at").alias("_last"),
    )
    earlier = Window.partitionBy(*SHARD).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_between", seconds_between(F.max("_last").over(earlier), F.col("_first")))
    counts = ["n_polls", "n_failed", "n_landed", "n_lost", "n_short", "n_late"]
    return days.groupBy(*SHARD).agg(
        *[F.sum(c).alias(c) for c in counts],
        (F.sum("_latency") / F.sum("n_landed")).alias("mean_latency_s"),
        F.greatest(F.max("_gap"), F.max("_between")).alias("longest_silence_s"),
    )
