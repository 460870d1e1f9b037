"""Reusable column expressions.

All helpers return ``Column`` objects made of built-in functions, so they
stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundingspark.schema import CANONICAL_COLUMNS, HOURS_PER_YEAR

# Columns that break ties between observations of one series at one
# ts_utc: the higher funding rate first, then the greater remaining
# columns in column order.  Series keys are the grouping, so they are left out.
TIE_BREAK_COLUMNS = [
    c for c in CANONICAL_COLUMNS if c not in ("ts_utc", "exchange", "symbol_canonical")
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apy_norm(rate: str | Column, interval_h: str | Column) -> Column:
    """Funding rate annualised without compounding: rate * (8760 / hours)."""
    return col(rate) * (F.lit(HOURS_PER_YEAR) / col(interval_h).cast("double"))


def newest_first() -> list[Column]:
    """Sort order ranking a series' rows newest first.

    Equal times rank the higher funding rate first (NaN above every number),
    then the greater remaining columns in column order with nulls lowest.
    Exact copies compare equal and so take consecutive ranks.
    """
    return [F.col("ts_utc").desc()] + [F.col(c).desc_nulls_last() for c in TIE_BREAK_COLUMNS]


def oldest_first() -> list[Column]:
    """Time order with the same tie rule as ``newest_first`` among equal times."""
    return [F.col("ts_utc").asc()] + [F.col(c).desc_nulls_last() for c in TIE_BREAK_COLUMNS]


def preferred_row_key(prefix: list[str] | None = None) -> Column:
    """Struct whose maximum is the preferred row under ``newest_first``.

    Struct comparison is field by field with nulls lowest and NaN highest,
    which is exactly the tie rule, so ``max`` of this struct picks a row in
    one partial-aggregating pass instead of a sort of the whole series.
    """
    fields = (prefix or ["ts_utc"]) + TIE_BREAK_COLUMNS
    return F.struct(*[F.col(c) for c in fields])


def volume_or_zero(c: str = "volume_24h_usd") -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def liquidity_or_zero(c: str) -> Column:
    """Null and NaN liquidity count as zero."""
    return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))


def extreme_and_liquid(abs_apy: float, min_vol: float) -> Column:
    """|apy_norm| >= abs_apy (NaN fails) and volume (null as 0) >= min_vol."""
    apy = F.col("apy_norm")
    return (~F.isnan(apy)) & (F.abs(apy) >= F.lit(abs_apy)) & (volume_or_zero() >= F.lit(min_vol))


def clears_thresholds(abs_apy: float, min_vol: float) -> Column:
    """As ``extreme_and_liquid``, but a NaN rate or volume passes: it compares above every number."""
    return (F.abs("apy_norm") >= F.lit(float(abs_apy))) & (volume_or_zero() >= F.lit(float(min_vol)))


def round_half_even_tenth_percent(c: str | Column) -> Column:
    """A fraction shown as a percent with one decimal, halves to even."""
    return F.rint(col(c) * F.lit(100.0) * F.lit(10.0)) / F.lit(10.0)


MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes between two times after truncating both to the whole UTC minute.

    Epoch arithmetic, so the result does not depend on the session time zone.
    """
    def minute(c: str | Column) -> Column:
        return F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_MINUTE))

    return (minute(end) - minute(start)).cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from ``start`` to ``end``, milliseconds kept."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / F.lit(1e6)


def utc_date(c: str | Column = "ts_utc") -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


# A decimal number as venues send it: optional sign, digits with an optional
# fraction, optional exponent.  White space around it is trimmed first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


# White-space characters stripped around numeric leaves before parsing.
WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed(c: str | Column) -> Column:
    return F.trim(col(c), F.lit(WHITE_SPACE))


def parse_decimal(c: str | Column) -> Column:
    """String leaf to a finite double; null when absent or unusable."""
    t = trimmed(c)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def decimal_is_bad(c: str | Column) -> Column:
    """True when a present leaf is not a usable finite decimal."""
    return col(c).isNotNull() & parse_decimal(c).isNull()


def parse_epoch_ms(c: str | Column) -> Column:
    """String leaf holding integer epoch milliseconds to a long; null if not."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def epoch_ms_is_bad(c: str | Column) -> Column:
    return col(c).isNotNull() & parse_epoch_ms(c).isNull()


def first_non_zero(primary: str | Column, fallback: str | Column) -> Column:
    """``primary`` unless it is null or zero, else ``fallback`` (zero kept there).

    Venues report the next rate and the next payout time in one of two
    fields; a zero first field means "not reported".
    """
    a = col(primary)
    return F.when(a.isNotNull() & (a != 0), a).otherwise(col(fallback))


def open_interest_usd(value: str | Column, amount: str | Column, mark: str | Column) -> Column:
    """Reported notional (zero kept), else contracts times a non-zero mark price."""
    v, m = col(value), col(mark)
    return F.when(v.isNotNull(), v).when(m.isNotNull() & (m != 0), col(amount) * m)


def utc_partition_values(ts: str | Column = "ts_utc") -> list[Column]:
    """Zero-padded UTC year, month and day of a timestamp, for folder names."""
    d = utc_date(ts)
    return [
        F.lpad(F.year(d).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(d).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("day"),
    ]


def basis_bps(mark: str | Column, index: str | Column) -> Column:
    """Distance of the mark price from the index in basis points; null unless both are usable."""
    known = [(p > 0) & (p < F.lit(float("inf"))) for p in (col(mark), col(index))]
    return F.when(known[0] & known[1], (col(mark) - col(index)) / col(index) * F.lit(10000.0))
