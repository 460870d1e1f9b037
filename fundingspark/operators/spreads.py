"""Cross-venue spreads over the latest fresh observations.

For every symbol fresh on several venues the *short* leg is the venue with
the highest annualised funding and the *long* leg the one with the lowest;
the spread is their difference.  Breakeven counts the funding epochs the
pair needs to repay its trading and basis costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.operators.recency import AsOf, latest_funding
from fundingspark.schema import (
    DEFAULT_BASIS_COST,
    DEFAULT_MAX_AGE_MIN,
    DEFAULT_TAKER_FEE_TOTAL,
)


def extremes_by_symbol(latest: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per symbol: venue count and both extreme legs, from one row per venue.

    NaN annualised values are dropped first.  Each leg is the minimum of a
    struct led by the value (negated for the maximum) and then the exchange,
    so ties go to the smallest exchange and the leg's rate and epoch length
    ride along: no join back to the latest rows is needed.
    """
    valid = latest.filter(~F.isnan("apy_norm"))
    return valid.groupBy(*(group or ["symbol_canonical"])).agg(
        F.count(F.lit(1)).alias("venue_count"),
        F.min(
            F.struct(
                (-F.col("apy_norm")).alias("k"),
                F.col("exchange"),
                F.col("apy_norm"),
                F.col("funding_rate"),
                F.col("funding_interval_h"),
            )
        ).alias("hi"),
        F.min(
            F.struct(
                F.col("apy_norm").alias("k"),
                F.col("exchange"),
                F.col("apy_norm"),
                F.col("funding_rate"),
                F.col("funding_interval_h"),
            )
        ).alias("lo"),
    )


def venue_extremes(
    funding: DataFrame, as_of: AsOf = None, max_age_min: int = DEFAULT_MAX_AGE_MIN
) -> DataFrame:
    """Per symbol: fresh venue count, and the venues holding the extreme APYs."""
    ext = extremes_by_symbol(latest_funding(funding, as_of, max_age_min))
    return ext.select(
        "symbol_canonical",
        "venue_count",
        F.col("hi.exchange").alias("venue_max"),
        F.col("hi.apy_norm").alias("apy_max"),
        F.col("lo.exchange").alias("venue_min"),
        F.col("lo.apy_norm").alias("apy_min"),
    )


def _paired(funding: DataFrame, as_of: AsOf, max_age_min: int) -> DataFrame:
    ext = extremes_by_symbol(latest_funding(funding, as_of, max_age_min))
    return ext.filter(F.col("venue_count") >= 2)


def cross_exchange_delta(
    funding: DataFrame, as_of: AsOf = None, max_age_min: int = DEFAULT_MAX_AGE_MIN
) -> DataFrame:
    """Highest minus lowest fresh APY per symbol fresh on two or more venues.

    Zero spreads stay; no liquidity gate.  Widest spread first.
    """
    return (
        _paired(funding, as_of, max_age_min)
        .select(
            "symbol_canonical",
            F.col("hi.exchange").alias("venue_max"),
            F.col("lo.exchange").alias("venue_min"),
            F.col("hi.apy_norm").alias("apy_max"),
            F.col("lo.apy_norm").alias("apy_min"),
            (F.col("hi.apy_norm") - F.col("lo.apy_norm")).alias("delta_apy"),
        )
        .orderBy(F.col("delta_apy").desc())
    )


def pairs_from_extremes(ext: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Leg rates, epoch lengths, binding epoch and per-epoch yield of each spread.

    epoch_yield = (r_short / h_short - r_long / h_long) * least(h_short, h_long),
    evaluated in that order.
    """
    p = ext.filter(F.col("venue_count") >= 2)
    h_s = F.col("hi.funding_interval_h")
    h_l = F.col("lo.funding_interval_h")
    binding = F.least(h_s, h_l)
    yield_ = (F.col("hi.funding_rate") / h_s - F.col("lo.funding_rate") / h_l) * binding
    return p.select(
        *(group or ["symbol_canonical"]),
        F.col("hi.exchange").alias("short_venue"),
        F.col("lo.exchange").alias("long_venue"),
        F.col("hi.funding_rate").alias("r_short"),
        F.col("lo.funding_rate").alias("r_long"),
        h_s.alias("interval_short_h"),
        h_l.alias("interval_long_h"),
        binding.alias("binding_interval_h"),
        yield_.alias("epoch_yield"),
    )


def breakeven_from_pairs(
    pairs: DataFrame, taker_fee_total: float, basis_cost: float, group: list[str] | None = None
) -> DataFrame:
    """Pairs with positive yield and the epochs needed to repay the costs."""
    cost = F.lit(float(taker_fee_total)) + F.lit(float(basis_cost))
    return pairs.filter(F.col("epoch_yield") > 0).select(
        *(group or ["symbol_canonical"]),
        "short_venue",
        "long_venue",
        "epoch_yield",
        "binding_interval_h",
        F.try_divide(cost, F.col("epoch_yield")).alias("breakeven_epochs"),
    )


def leg_pairs(
    funding: DataFrame, as_of: AsOf = None, max_age_min: int = DEFAULT_MAX_AGE_MIN
) -> DataFrame:
    """For each spread: both legs' rate and epoch length, binding epoch, yield."""
    return pairs_from_extremes(extremes_by_symbol(latest_funding(funding, as_of, max_age_min)))


def breakeven_epochs(
    funding: DataFrame,
    as_of: AsOf = None,
    max_age_min: int = DEFAULT_MAX_AGE_MIN,
    taker_fee_total: float = DEFAULT_TAKER_FEE_TOTAL,
    basis_cost: float = DEFAULT_BASIS_COST,
) -> DataFrame:
    """Pairs with a positive per-epoch yield, ranked by epochs to repay costs.

    breakeven_epochs = (taker_fee_total + basis_cost) / epoch_yield, fractional
    and counted in each pair's own binding interval.  Soonest first.
    """
    pairs = leg_pairs(funding, as_of, max_age_min)
    return breakeven_from_pairs(pairs, taker_fee_total, basis_cost).orderBy(
        F.col("breakeven_epochs").asc_nulls_last()
    )
