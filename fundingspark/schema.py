"""Schemas and default parameters shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

NATURAL_KEY = ["exchange", "symbol_canonical", "ts_utc"]

# The twelve canonical observation columns, in storage order.
CANONICAL_COLUMNS = [
    "ts_utc",
    "exchange",
    "symbol_canonical",
    "funding_rate",
    "funding_interval_h",
    "predicted_rate",
    "next_funding_ts",
    "mark_price",
    "index_price",
    "open_interest_usd",
    "volume_24h_usd",
    "apy_norm",
]

FUNDING_SCHEMA = T.StructType(
    [
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol_canonical", T.StringType()),
        T.StructField("funding_rate", T.DoubleType()),
        T.StructField("funding_interval_h", T.ByteType()),
        T.StructField("predicted_rate", T.DoubleType()),
        T.StructField("next_funding_ts", T.TimestampType()),
        T.StructField("mark_price", T.DoubleType()),
        T.StructField("index_price", T.DoubleType()),
        T.StructField("open_interest_usd", T.DoubleType()),
        T.StructField("volume_24h_usd", T.DoubleType()),
        T.StructField("apy_norm", T.DoubleType()),
    ]
)

# Stored history adds the UTC date of ts_utc as Hive partition columns.
PARTITION_COLUMNS = ["year", "month", "day"]

HISTORY_SCHEMA = T.StructType(
    FUNDING_SCHEMA.fields
    + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
)

# Landed payload envelope: one row per venue tick.  Every numeric leaf is a
# string because venues send numbers in inconsistent forms.
RATE_ENTRY = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "key",
            "symbol",
            "fundingRate",
            "nextFundingRate",
            "predictedRate",
            "fundingTimestamp",
            "nextFundingTimestamp",
            "markPrice",
            "indexPrice",
            "info",
        )
    ]
)
TICKER_ENTRY = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("quoteVolume", T.StringType())]
)
OPEN_INTEREST_ENTRY = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("openInterestValue", T.StringType()),
        T.StructField("openInterestAmount", T.StringType()),
    ]
)
FEED_TICKS_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rates", T.ArrayType(RATE_ENTRY)),
        T.StructField("tickers", T.ArrayType(TICKER_ENTRY)),
        T.StructField("open_interests", T.ArrayType(OPEN_INTEREST_ENTRY)),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

MARKETS_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("market_id", T.StringType()),
        T.StructField("market", T.StringType()),
    ]
)

VENUES_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("list_order", T.IntegerType()),
        T.StructField("taker_fee", T.DoubleType()),
    ]
)

COLLECTOR_POLLS_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("shard_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("entries_sent", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "collector_polls": COLLECTOR_POLLS_SCHEMA,
    "funding": FUNDING_SCHEMA,
    "feed_ticks": FEED_TICKS_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "venues": VENUES_SCHEMA,
}

# Default parameters of the analyses.
HOURS_PER_YEAR = 8760.0
DEFAULT_MAX_AGE_MIN = 5
DEFAULT_ABS_APY = 0.5
DEFAULT_MIN_VOL = 2_000_000.0
DEFAULT_PERSIST_N = 3
DEFAULT_TAKER_FEE = 0.0005
DEFAULT_TAKER_FEE_TOTAL = 4 * DEFAULT_TAKER_FEE
DEFAULT_BASIS_BPS = 5.0
DEFAULT_BASIS_COST = DEFAULT_BASIS_BPS / 10_000
DEFAULT_ALERT_MAX_EPOCHS = 3.0
DEFAULT_LEG_MIN_VOLUME = 2_000_000.0
DEFAULT_LEG_MIN_OI = 1_000_000.0
DEFAULT_LEG_MIN_ABS_APY = 0.3
DEFAULT_MIN_DELTA_APY = 0.5
DEFAULT_INTERVAL_H = 8
DEFAULT_POLL_SECONDS = 45
