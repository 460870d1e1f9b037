"""Forecasts of the rate that a series will pay at its coming payout.

Several venues publish no prediction.  Rates drift back towards their usual level, so a forecast moves
the last known rate some way towards the mean of the day before.  How far is fitted for each venue on
the first half of history, and is nothing unless the gain there is beyond chance: episodes of extreme
funding make single payouts miss widely.  The second half shows how good the forecasts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundingspark.operators.recency import SERIES
from fundingspark.operators.research import payout_times, window_matches
from fundingspark.operators.sequence import observations, time_chunk
from fundingspark.session import materialize

SETTLING_MINUTES = 10
MEAN_HOURS = 24
STEPS = [i / 10 for i in range(11)]
MIN_PAYOUTS = 30
"""Venues with fewer payouts to learn from keep the last rate as their forecast."""
SURE_ERRORS = 3.0
"""Standard errors by which a step's mean gain over the last rate must exceed zero."""


def rates_known_at(rates: DataFrame, moments: DataFrame) -> DataFrame:
    """Add ``last_rate`` and ``usual_rate`` as known at the time ``known_at`` of each moment.

    Both come from one summary row for each series and hour, so no task holds the observations of a
    whole series; only the moment's own hour is read row by row.  ``usual_rate`` is the mean of the
    hourly means over the 24 hours before that hour, null without any.
    """
    seen = rates.withColumn("hour", time_chunk("ts_utc", 60))
    newest = F.max(F.struct("ts_utc", "funding_rate"))
    hourly = seen.groupBy(*SERIES, "hour").agg(newest.alias("newest"), F.avg("funding_rate").alias("mean"))
    asked = moments.withColumn("hour", time_chunk("known_at", 60))
    same_hour = (
        asked.join(seen, [*SERIES, "hour"]).filter("ts_utc <= known_at").groupBy(*SERIES, "P").agg(newest.alias("within"))
    )
    by_hour = Window.partitionBy(*SERIES).orderBy("hour")
    earlier = (
        asked.unionByName(hourly, allowMissingColumns=True)
        .withColumn("before", F.max("newest").over(by_hour.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("usual_rate", F.avg("mean").over(by_hour.rangeBetween(-MEAN_HOURS, -1)))
        .filter("P IS NOT NULL")
        .drop("newest", "mean", "hour")
    )
    return (
        earlier.join(same_hour, [*SERIES, "P"], "left")
        .withColumn("last_rate", F.coalesce("within", "before")["funding_rate"])
        .drop("within", "before")
    )


def payout_forecast(funding: DataFrame, lead_minutes: int = 60) -> DataFrame:
    """Forecast and settled rate of every payout in the second half of history.

    A forecast uses only rows at least ``lead_minutes`` older than its payout, and steps fitted on
    payouts up to the middle of history.  Observations with a NaN rate are skipped; payouts without a
    settled or an earlier rate have no row.
    """
    rates = observations(funding).select(*SERIES, "ts_utc", "funding_rate").filter(~F.isnan("funding_rate"))
    payouts = payout_times(funding)
    settled = (
        window_matches(rates, payouts, SETTLING_MINUTES)
        .filter("ts_utc < P")
        .groupBy(*SERIES, "P")
        .agg(F.max_by("funding_rate", "ts_utc").alias("settled_rate"))
    )
    lead = F.make_dt_interval(mins=F.lit(int(lead_minutes)))
    known = rates_known_at(rates, settled.withColumn("known_at", F.col("P") - lead)).filter("last_rate IS NOT NULL")
    known = materialize(known, "payouts")
    first, last = F.unix_micros(F.min("ts_utc")), F.unix_micros(F.max("ts_utc"))
    split = F.lit(funding.agg(F.timestamp_micros(first + F.floor((last - first) / 2))).first()[0])

    towards = F.coalesce("usual_rate", "last_rate") - F.col("last_rate")
    missed = F.abs(F.col("last_rate") - F.col("settled_rate"))
    gains = []
    for step in STEPS:
        gain = missed - F.abs(F.col("last_rate") + step * towards - F.col("settled_rate"))
        sure = F.avg(gain) - SURE_ERRORS * F.stddev_pop(gain) / F.sqrt(F.count(gain))
        gains.append(F.struct(sure, F.lit(-step).alias("back")))
    steps = (
        known.filter(F.col("P") <= split)
        .groupBy("exchange")
        .agg((-F.array_max(F.array(*gains))["back"]).alias("step"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= MIN_PAYOUTS)
        .drop("n")
    )
    forecast = F.col("last_rate") + F.coalesce("step", F.lit(0.0)) * towards
    return (
        known.filter(F.col("known_at") >= split)
        .join(steps, "exchange", "left")
        .select(
            *SERIES,
            F.col("P").alias("payout_ts"),
            "settled_rate",
            "last_rate",
            F.when(F.abs(forecast) < float("inf"), forecast).otherwise(0.0).alias("forecast_rate"),
        )
    )
