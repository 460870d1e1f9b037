"""Small hand-built inputs for tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from fundingspark.schema import FEED_TICKS_SCHEMA, FUNDING_SCHEMA, MARKETS_SCHEMA

DAY = dt.datetime(2024, 1, 1)


def at(hh: int, mm: int, ss: int = 0, ms: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(hours=hh, minutes=mm, seconds=ss, milliseconds=ms)


def funding_row(ts, exchange, symbol, rate, h, volume=None, oi=None, **extra):
    row = {
        "ts_utc": ts,
        "exchange": exchange,
        "symbol_canonical": symbol,
        "funding_rate": float(rate),
        "funding_interval_h": int(h),
        "predicted_rate": None,
        "next_funding_ts": None,
        "mark_price": None,
        "index_price": None,
        "open_interest_usd": None if oi is None else float(oi),
        "volume_24h_usd": None if volume is None else float(volume),
        "apy_norm": float(rate) * (8760.0 / int(h)),
    }
    row.update(extra)
    return tuple(row[f.name] for f in FUNDING_SCHEMA.fields)


def golden_rows():
    """Sixteen observations on 2024-01-01 covering the recency and pairing rules."""
    return [
        funding_row(at(0, 8), "binance", "BTC", 0.0005, 4, 5e6, 2e6),
        funding_row(at(0, 8, 45), "binance", "BTC", 0.0005, 4, 5e6, 2e6),
        funding_row(at(0, 9, 30), "binance", "BTC", 0.0005, 4, 5e6, 2e6),
        funding_row(at(0, 9, 30), "okx", "BTC", -0.0002, 8, 5e6, 2e6),
        funding_row(at(0, 5), "binance", "ETH", 0.0008, 8, 3e6, 2e6),
        funding_row(at(0, 8, 45), "binance", "ETH", -0.0008, 8, 3e6, 2e6),
        funding_row(at(0, 9, 30), "binance", "ETH", 0.0008, 8, 3e6, 2e6),
        funding_row(at(0, 8), "bybit", "ETH", -0.0003, 1, None, 2e6),
        funding_row(at(0, 8, 45), "bybit", "ETH", -0.0003, 1, 4e6, 2e6),
        funding_row(at(0, 9, 30), "bybit", "ETH", -0.0003, 1, 4e6, 2e6),
        funding_row(at(0, 9, 30), "okx", "SOL", 0.004, 8, 9e6, None),
        funding_row(at(0, 9, 30), "bybit", "SOL", 0.0001, 8, 9e6, 2e6),
        funding_row(at(0, 4, 59), "gate", "SOL", 0.01, 8, 9e6, 2e6),
        funding_row(at(0, 9, 30), "binance", "XRP", 0.0001, 8, 9e6, 2e6),
        funding_row(at(0, 9, 30), "okx", "XRP", 0.0001, 8, 9e6, 2e6),
        funding_row(at(0, 9, 30), "okx", "DOGE", 0.002, 8, 9e6, 2e6),
    ]


def funding_frame(spark, rows):
    return spark.createDataFrame(rows, FUNDING_SCHEMA)


SAME_AS_KEY = object()


def rate_entry(key, symbol=SAME_AS_KEY, rate=None, info=None, **fields):
    entry = {
        "key": key,
        "symbol": key if symbol is SAME_AS_KEY else symbol,
        "fundingRate": rate,
        "nextFundingRate": None,
        "predictedRate": None,
        "fundingTimestamp": None,
        "nextFundingTimestamp": None,
        "markPrice": None,
        "indexPrice": None,
        "info": None if info is None else (info if isinstance(info, str) else json.dumps(info)),
    }
    entry.update(fields)
    return entry


def payload(tick_id, exchange, ts_ms, mode, rates, tickers=(), ois=(), landed_ms=None):
    landed = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=landed_ms or ts_ms + 1000)
    return (
        tick_id,
        exchange,
        ts_ms,
        mode,
        None if rates is None else [dict(r) for r in rates],
        None if tickers is None else [dict(t) for t in tickers],
        None if ois is None else [dict(o) for o in ois],
        landed,
    )


def feed_frame(spark, payloads):
    return spark.createDataFrame(payloads, FEED_TICKS_SCHEMA)


def markets_frame(spark, rows):
    return spark.createDataFrame(
        [(e, mid, json.dumps(m) if isinstance(m, dict) else m) for e, mid, m in rows], MARKETS_SCHEMA
    )
