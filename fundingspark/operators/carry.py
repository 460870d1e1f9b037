"""Realised funding carry of cross-venue pairs after their costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.operators.costs import with_leg_fees
from fundingspark.operators.recency import SERIES, history_end
from fundingspark.operators.replay import pairs_by_evaluation_time
from fundingspark.operators.research import payout_times, window_matches
from fundingspark.operators.sequence import observations, time_chunk
from fundingspark.schema import DEFAULT_BASIS_COST, DEFAULT_TAKER_FEE

POSITION = ["as_of", "symbol_canonical"]


def payout_rates(funding: DataFrame, window_min: int = 10) -> DataFrame:
    """The rate that each payout ``P`` of a series pays: its last one within window_min before P.

    NaN rates are skipped; ``paid`` is null for a payout without a rate in the window.
    """
    rates = observations(funding).select(*SERIES, "ts_utc", "funding_rate").filter(~F.isnan("funding_rate"))
    payouts = payout_times(funding)
    before = window_matches(rates, payouts, window_min).filter(F.col("ts_utc") < F.col("P"))
    paid = before.groupBy(*SERIES, "P").agg(F.max_by("funding_rate", "ts_utc").alias("paid"))
    return payouts.join(paid, [*SERIES, "P"], "left")


def pair_carry_pnl(
    funding: DataFrame,
    fees: DataFrame,
    hold_epochs: int = 3,
    step_minutes: int = 60,
    window_min: int = 10,
    basis_cost: float = DEFAULT_BASIS_COST,
    default_fee: float = DEFAULT_TAKER_FEE,
) -> DataFrame:
    """What each pair of the replayed breakeven ranking earned when held, net of its costs.

    A position opened at ``as_of`` receives the short leg's payouts and pays
    the long leg's until ``hold_epochs`` binding epochs have passed.  It is
    ``complete`` when every payout has a known rate and the history reaches
    its end.  Legs meet payouts by equal hour, never by whole series.
    """
    held = F.make_dt_interval(hours=F.lit(int(hold_epochs)) * F.col("binding_interval_h").cast("int"))
    opened = with_leg_fees(
        pairs_by_evaluation_time(funding, step_minutes).withColumn("hold_end", F.col("as_of") + held),
        fees,
        default_fee,
    )
    leg = lambda venue, sign: F.struct(F.col(venue).alias("exchange"), F.lit(sign).alias("sign"))
    legs = opened.select(
        *POSITION,
        "hold_end",
        F.explode(F.array(leg("short_venue", 1), leg("long_venue", -1))).alias("leg"),
    ).select(*POSITION, "hold_end", "leg.*")
    hours = F.explode(F.sequence(time_chunk("as_of"), time_chunk("hold_end")))
    payouts = payout_rates(funding, window_min).withColumn("_hour", time_chunk("P"))
    due = legs.withColumn("_hour", hours).join(payouts, [*SERIES, "_hour"]).filter(
        (F.col("P") > F.col("as_of")) & (F.col("P") <= F.col("hold_end"))
    )
    earned = due.groupBy(*POSITION).agg(
        F.count_if((F.col("sign") > 0) & F.col("paid").isNotNull()).alias("payouts_short"),
        F.count_if((F.col("sign") < 0) & F.col("paid").isNotNull()).alias("payouts_long"),
        F.sum(F.col("sign") * F.col("paid")).alias("gross_carry"),
        F.count_if(F.col("paid").isNull()).alias("_unpaid"),
    )
    last = F.lit(history_end(funding)).cast("timestamp") + F.make_dt_interval(mins=F.lit(int(window_min)))
    gross = F.coalesce("gross_carry", F.lit(0.0))
    cost = F.col("taker_fee_total") + F.lit(float(basis_cost))
    return opened.join(earned, POSITION, "left").select(
        *POSITION,
        "short_venue",
        "long_venue",
        "breakeven_epochs",
        "hold_end",
        F.coalesce("payouts_short", F.lit(0)).cast("bigint").alias("payouts_short"),
        F.coalesce("payouts_long", F.lit(0)).cast("bigint").alias("payouts_long"),
        gross.alias("gross_carry"),
        cost.alias("total_cost"),
        (gross - cost).alias("net_carry"),
        ((F.coalesce("_unpaid", F.lit(0)) == 0) & (F.col("hold_end") <= last)).alias("complete"),
    )
