"""From landed venue payloads to canonical funding observations.

A landed payload is one venue tick: the funding feed (``rates``), the ticker
feed and the open-interest feed, each a list of entries keyed by the feed's
own key.  Numeric leaves are strings in whatever form the venue sent.

The flow is: drop repeated deliveries of a payload (``tick_id``); attach each
rate entry's ticker and open interest by equal key *inside the payload row*
(so no shuffle is needed for those lookups); explode to one row per entry;
route per venue mode; validate numbers; and build the canonical row.  Entries
with unusable numbers are quarantined with a reason instead of failing the
payload, so one bad value never loses the rest of a tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundingspark.functions.columns import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    apy_norm,
    first_non_zero,
    open_interest_usd,
    trimmed,
)
from fundingspark.functions.intervals import hours_or_default, with_resolved_interval
from fundingspark.schema import CANONICAL_COLUMNS

RATE_FIELDS = [
    "symbol",
    "fundingRate",
    "nextFundingRate",
    "predictedRate",
    "fundingTimestamp",
    "nextFundingTimestamp",
    "markPrice",
    "indexPrice",
    "info",
]
PAYLOAD_COLUMNS = ["tick_id", "exchange", "ts_ms", "mode"]


SALTS = 8
MAX_EPOCH_MS = (2**63 - 1) // 1000


def _once(entries: DataFrame) -> DataFrame:
    """Drop what repeated deliveries of a payload, which are identical copies, add to its entries.

    Copies go after flattening and narrowing, so no shuffle moves whole payloads.
    """
    return entries.distinct().drop("entry_pos")


def _first_match(entries: str, key: Column, field: str) -> Column:
    return F.get(F.filter(F.col(entries), lambda e: e["key"] == key), 0)[field]


def payload_entries(payloads: DataFrame, with_feeds: bool = False) -> DataFrame:
    """One row per rates entry with its list position; null or empty lists give none.

    With ``with_feeds`` each entry also carries its payload's ticker volume
    and open-interest value and amount, matched by equal key within the same
    payload (first match in list order).
    """
    def enrich(r: Column) -> Column:
        fields = [r[f].alias(f) for f in ["key"] + RATE_FIELDS]
        if with_feeds:
            fields += [
                _first_match("tickers", r["key"], "quoteVolume").alias("quoteVolume"),
                _first_match("open_interests", r["key"], "openInterestValue").alias(
                    "openInterestValue"
                ),
                _first_match("open_interests", r["key"], "openInterestAmount").alias(
                    "openInterestAmount"
                ),
            ]
        return F.struct(*fields)

    return payloads.select(
        *PAYLOAD_COLUMNS,
        F.posexplode(F.transform("rates", enrich)).alias("entry_pos", "e"),
    ).select(*PAYLOAD_COLUMNS, "entry_pos", F.col("e.key").alias("feed_key"), "e.*").drop("key")


def payload_scan(feed_ticks: DataFrame) -> DataFrame:
    """Flatten every landed payload's funding feed, repeated payloads included."""
    return payload_entries(feed_ticks).select(
        *PAYLOAD_COLUMNS, "feed_key", *RATE_FIELDS
    )


def ticker_entries(feed_ticks: DataFrame) -> DataFrame:
    """Flatten the ticker feed: tick_id, key, quoteVolume."""
    return feed_ticks.select("tick_id", F.explode("tickers").alias("t")).select(
        "tick_id", "t.key", "t.quoteVolume"
    )


def open_interest_entries(feed_ticks: DataFrame) -> DataFrame:
    """Flatten the open-interest feed: tick_id, key, value and amount."""
    return feed_ticks.select("tick_id", F.explode("open_interests").alias("o")).select(
        "tick_id", "o.key", "o.openInterestValue", "o.openInterestAmount"
    )


def _market_json(key: str) -> Column:
    return F.try_variant_get(F.try_parse_json("market"), f"$.{key}", "variant")


def _market_symbol() -> Column:
    return F.try_variant_get(F.try_parse_json("market"), "$.symbol", "string")


def _is_eligible() -> Column:
    """swap and linear are JSON true, settle is exactly "USDT", active true or absent."""
    active = _market_json("active")
    return (
        (F.to_json(_market_json("swap")) == "true")
        & (F.to_json(_market_json("linear")) == "true")
        & (F.to_json(_market_json("settle")) == '"USDT"')
        & (active.isNull() | (F.to_json(active) == "true"))
    )


def eligible_markets(markets: DataFrame) -> DataFrame:
    """Active, linear, USDT-settled swaps, one row per (exchange, market_id).

    The market JSON is read as VARIANT so that a JSON ``true`` differs from
    the string "true", and an absent ``active`` key (active) differs from an
    explicit null (inactive).
    """
    return (
        markets.filter(_is_eligible())
        .select("exchange", "market_id", _market_symbol().alias("symbol"))
        .dropDuplicates(["exchange", "market_id"])
    )


def eligible_symbols(markets: DataFrame) -> DataFrame:
    """Distinct (exchange, symbol) of eligible markets, for routing.

    Repeated catalogue rows are exact copies, so one distinct suffices.
    """
    return (
        markets.filter(_is_eligible())
        .select("exchange", _market_symbol().alias("symbol"))
        .filter(F.col("symbol").isNotNull())
        .distinct()
    )


def route(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Keep the entries that count for each venue mode.

    ``batch`` keeps all; ``per_symbol`` keeps entries whose key equals an
    eligible market symbol of the same venue; ``unsupported`` none.  Only
    per-symbol entries meet the market catalogue.  Every payload lists much
    the same symbols, so each one is dealt out over ``SALTS`` keys by payload,
    against as many copies of the catalogue, which does not grow with history.
    """
    eligible = eligible_symbols(markets).select(
        "exchange", F.col("symbol").alias("feed_key"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    )
    asked = entries.filter(F.col("mode") == "per_symbol").withColumn(
        "_salt", F.pmod(F.xxhash64("tick_id"), F.lit(SALTS)).cast("int")
    )
    fetched = asked.join(eligible, ["exchange", "feed_key", "_salt"], "left_semi").select(*entries.columns)
    return entries.filter(F.col("mode") == "batch").unionByName(fetched)


def route_rates(feed_ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Routed funding records of distinct payloads."""
    routed = route(payload_entries(feed_ticks), markets)
    return _once(routed.select(*PAYLOAD_COLUMNS, "feed_key", "symbol", "fundingRate", "entry_pos"))


def funding_interval(feed_ticks: DataFrame) -> DataFrame:
    """Each record's epoch length and whether it fell back to the default."""
    e = with_resolved_interval(payload_entries(feed_ticks), "info")
    return _once(e.select(
        "tick_id",
        "exchange",
        "feed_key",
        "info",
        hours_or_default("_resolved_h").alias("funding_interval_h"),
        F.col("_resolved_h").isNull().alias("defaulted"),
        "entry_pos",
    ))


def interval_fallback_audit(feed_ticks: DataFrame) -> DataFrame:
    """Records whose epoch length defaulted, with raw info, to fix parsers."""
    e = with_resolved_interval(payload_entries(feed_ticks), "info")
    defaulted = e.filter(F.col("_resolved_h").isNull())
    return _once(defaulted.select("tick_id", "exchange", "feed_key", "symbol", "info", "entry_pos"))


# Numeric leaves checked for quarantine, with the parser each one needs.
DECIMAL_LEAVES = [
    "fundingRate",
    "markPrice",
    "indexPrice",
    "nextFundingRate",
    "predictedRate",
    "quoteVolume",
    "openInterestValue",
    "openInterestAmount",
]
EPOCH_MS_LEAVES = ["fundingTimestamp", "nextFundingTimestamp"]


def _parsed(c: str) -> str:
    return f"_p_{c}"


def routed_entries(payloads: DataFrame, markets: DataFrame) -> DataFrame:
    """Routed rate entries of distinct payloads with their ticker and open interest."""
    return route(payload_entries(payloads, with_feeds=True), markets)


def checked_records(payloads: DataFrame, markets: DataFrame) -> DataFrame:
    """Routed entries with symbol and rate, their feeds attached, and a reason.

    ``payloads`` must already be distinct by tick_id.
    """
    return check_records(routed_entries(payloads, markets))


def check_records(routed: DataFrame, keep_absent: bool = False) -> DataFrame:
    """Validate routed entries: parse each numeric leaf once, attach a reason.

    Every numeric leaf is parsed exactly once into a ``_p_`` column and the
    epoch length resolved once; ``reason`` is null for a convertible record,
    else ``bad_rate`` or ``bad_number``.  Entries without symbol or rate are
    dropped, or with ``keep_absent`` kept with ``_present`` false and no
    reason, so per-payload counts can read the same table.
    """
    if keep_absent:
        present = routed.withColumn(
            "_present", F.col("symbol").isNotNull() & F.col("fundingRate").isNotNull()
        )
    else:
        present = valid_rates(routed).withColumn("_present", F.lit(True))
    leaves = DECIMAL_LEAVES + EPOCH_MS_LEAVES
    trimmed_leaves = present.select("*", *[trimmed(c).alias(f"_t_{c}") for c in leaves])
    cast = trimmed_leaves.select(
        "*",
        *[
            F.when(F.col(f"_t_{c}").rlike(DECIMAL_PATTERN), F.col(f"_t_{c}").try_cast("double")).alias(
                f"_c_{c}"
            )
            for c in DECIMAL_LEAVES
        ],
        *[
            _within_timestamps(
                F.when(F.col(f"_t_{c}").rlike(INTEGER_PATTERN), F.col(f"_t_{c}").try_cast("bigint"))
            ).alias(_parsed(c))
            for c in EPOCH_MS_LEAVES
        ],
    )
    finite = cast.select(
        "*",
        *[
            F.when(F.abs(F.col(f"_c_{c}")) < F.lit(float("inf")), F.col(f"_c_{c}")).alias(_parsed(c))
            for c in DECIMAL_LEAVES
        ],
    ).drop(*[f"_t_{c}" for c in leaves], *[f"_c_{c}" for c in DECIMAL_LEAVES])
    bad_number = _within_timestamps(F.col("ts_ms")).isNull()
    for c in DECIMAL_LEAVES[1:] + EPOCH_MS_LEAVES:
        bad_number = bad_number | (F.col(c).isNotNull() & F.col(_parsed(c)).isNull())
    reason = F.when(~F.col("_present"), F.lit(None).cast("string")).when(
        F.col(_parsed("fundingRate")).isNull(), F.lit("bad_rate")
    ).when(bad_number, F.lit("bad_number"))
    return with_resolved_interval(finite.withColumn("reason", reason), "info")


def _within_timestamps(epoch_ms: Column) -> Column:
    """Milliseconds that a microsecond timestamp can hold, else null."""
    return F.when(epoch_ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), epoch_ms)


def quarantine(checked: DataFrame) -> DataFrame:
    """The rejected records with their reason and the raw entry as JSON."""
    raw_fields = ["feed_key"] + RATE_FIELDS + ["quoteVolume", "openInterestValue", "openInterestAmount"]
    return _once(checked.filter(F.col("reason").isNotNull()).select(
        "tick_id",
        "exchange",
        "ts_ms",
        F.col("feed_key").alias("key"),
        "reason",
        F.to_json(F.struct(*[F.col(c) for c in raw_fields])).alias("raw"),
        "entry_pos",
    ))


def valid_rates(entries: DataFrame) -> DataFrame:
    """Records with both a symbol and a funding rate; a zero rate stays."""
    return entries.filter(F.col("symbol").isNotNull() & F.col("fundingRate").isNotNull())


def canonicalize(checked: DataFrame) -> DataFrame:
    """Convert accepted records to canonical rows plus tick_id, feed_key, entry_pos.

    Zero and null follow the feeds' conventions: a zero next rate or payout
    time falls back to the alternative field; a reported open-interest value
    (zero included) wins over amount times mark price, which needs a
    non-zero mark.
    """
    ok = checked.filter(F.col("_present") & F.col("reason").isNull())
    p = {c: F.col(_parsed(c)) for c in DECIMAL_LEAVES + EPOCH_MS_LEAVES}
    hours = hours_or_default("_resolved_h")
    return ok.select(
        "tick_id",
        "feed_key",
        "entry_pos",
        F.timestamp_millis("ts_ms").alias("ts_utc"),
        "exchange",
        F.col("symbol").alias("symbol_canonical"),
        p["fundingRate"].alias("funding_rate"),
        hours.alias("funding_interval_h"),
        first_non_zero(p["nextFundingRate"], p["predictedRate"]).alias("predicted_rate"),
        F.timestamp_millis(
            first_non_zero(p["fundingTimestamp"], p["nextFundingTimestamp"])
        ).alias("next_funding_ts"),
        p["markPrice"].alias("mark_price"),
        p["indexPrice"].alias("index_price"),
        open_interest_usd(
            p["openInterestValue"], p["openInterestAmount"], p["markPrice"]
        ).alias("open_interest_usd"),
        p["quoteVolume"].alias("volume_24h_usd"),
    ).withColumn("apy_norm", apy_norm("funding_rate", "funding_interval_h"))


def venue_snapshot(feed_ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """One canonical row per routed, valid funding record of each distinct payload."""
    return _once(canonicalize(checked_records(feed_ticks, markets))).select(
        "tick_id", "feed_key", *CANONICAL_COLUMNS
    )


def quarantine_payloads(feed_ticks: DataFrame, markets: DataFrame) -> DataFrame:
    return quarantine(checked_records(feed_ticks, markets))


def newest_payloads(feed_ticks: DataFrame) -> DataFrame:
    """Each venue's newest payload by ts_ms; equal times go to the smaller tick_id.

    The chosen ids are at most one per venue, so they are broadcast and payloads stay in place.
    """
    ticks = feed_ticks.select("tick_id", "exchange", "ts_ms").distinct()
    best = ticks.groupBy("exchange").agg(
        F.max(F.struct(F.col("ts_ms"), (-F.col("tick_id")).alias("neg_id"))).alias("b")
    )
    chosen = best.select((-F.col("b.neg_id")).alias("tick_id"))
    return feed_ticks.join(F.broadcast(chosen), "tick_id", "left_semi")


def snapshot_all(feed_ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Live snapshot from every venue's newest payload; no deduplication across venues."""
    return venue_snapshot(newest_payloads(feed_ticks), markets).select(*CANONICAL_COLUMNS)


def ingest_counts(feed_ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Per distinct payload: rows produced, records quarantined, per-symbol coverage."""
    return counts_from_checked(feed_ticks, checked_records(feed_ticks, markets), markets)


def counts_from_checked(payloads: DataFrame, checked: DataFrame, markets: DataFrame) -> DataFrame:
    """Per payload counts from already checked records (see ``checked_records``)."""
    routed_ps = route(payload_entries(payloads).filter(F.col("mode") == "per_symbol"), markets)
    return payload_counts(payload_ticks(payloads), routed_ps, checked, markets)


def payload_counts(
    ticks: DataFrame, routed: DataFrame, checked: DataFrame, markets: DataFrame
) -> DataFrame:
    """Per payload: rows produced, quarantined, and per-symbol coverage.

    ``ticks`` lists the distinct payloads (tick_id, exchange, ts_ms, mode);
    ``routed`` their routed entries; ``checked`` the checked records.
    """
    records = checked.select("tick_id", "entry_pos", "_present", "reason").distinct()
    per_tick = records.groupBy("tick_id").agg(
        F.count_if(F.col("_present") & F.col("reason").isNull()).alias("rows_produced"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    ok = (
        routed.filter(F.col("mode") == "per_symbol")
        .groupBy("tick_id")
        .agg(F.countDistinct("feed_key").alias("ok"))
    )
    attempted = (
        eligible_symbols(markets).groupBy("exchange").agg(F.count(F.lit(1)).alias("attempted"))
    )
    per_symbol = F.col("mode") == "per_symbol"
    return (
        ticks.join(per_tick, "tick_id", "left")
        .join(ok, "tick_id", "left")
        .join(attempted, "exchange", "left")
        .select(
            *PAYLOAD_COLUMNS,
            F.coalesce("rows_produced", F.lit(0)).cast("bigint").alias("rows_produced"),
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
            F.when(per_symbol, F.coalesce("attempted", F.lit(0))).cast("bigint").alias(
                "symbols_attempted"
            ),
            F.when(per_symbol, F.coalesce("ok", F.lit(0))).cast("bigint").alias("symbols_ok"),
        )
    )


def payload_ticks(feed_ticks: DataFrame) -> DataFrame:
    """Distinct payload identities, reading only four scalar columns."""
    return feed_ticks.select(*PAYLOAD_COLUMNS).dropDuplicates(["tick_id"])


def latency_s() -> Column:
    return (F.unix_micros("landed_at") - F.col("ts_ms") * F.lit(1000)).cast("double") / F.lit(1e6)


def payload_latency(feed_ticks: DataFrame) -> DataFrame:
    """Per distinct tick_id: venue, latency in seconds and delivery count.

    Only four scalar columns are read, so the nested feeds are never scanned.
    """
    return (
        feed_ticks.select("tick_id", "exchange", "ts_ms", "landed_at")
        .groupBy("tick_id")
        .agg(
            F.first("exchange").alias("exchange"),
            F.min(latency_s()).alias("latency_s"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


def delivery_latency(feed_ticks: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per venue: payload count, mean and max latency, late and repeated deliveries."""
    return payload_latency(feed_ticks).groupBy("exchange").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.avg("latency_s").alias("mean_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
        F.count_if(F.col("latency_s") > F.lit(float(late_after_s))).alias("n_late"),
        (F.sum("deliveries") - F.count(F.lit(1))).cast("bigint").alias("n_redelivered"),
    )
