"""Payload conversion rules on small made-up payloads."""

import datetime as dt

import pytest

from fundingspark.operators import ingest
from tests.rows import feed_frame, markets_frame, payload, rate_entry

INTERVAL_CASES = [
    ({"interval": 4}, 4, False),
    ({"interval": "2"}, 2, False),
    ({"interval": 4.7}, 4, False),
    ({"interval": True}, 1, False),
    ({"interval": "PT4H"}, 4, False),
    ({"fundingInterval": "1 Hour"}, 1, False),
    ({"funding_interval_hours": 8}, 8, False),
    ({"interval": "24h"}, 4, False),
    ({"interval": "12h"}, 2, False),
    ({"interval": "1h", "fundingIntervalHours": 4}, 1, False),
    ({"interval": "n/a", "fundingIntervalHours": 4}, 4, False),
    ({"interval": None, "fundingInterval": "2h"}, 2, False),
    ({"interval": " +2 "}, 2, False),
    ({"interval": "4.0"}, 8, True),
    ({"fundingInterval": 240}, 8, True),
    ({}, 8, True),
    ("not json", 8, True),
]


def test_interval_resolution(spark):
    rates = [rate_entry(f"K{i}", rate="0.0001", info=info) for i, (info, _, _) in enumerate(INTERVAL_CASES)]
    feed = feed_frame(spark, [payload(1, "okx", 1704067200000, "batch", rates)])
    got = {r.feed_key: (r.funding_interval_h, r.defaulted) for r in ingest.funding_interval(feed).collect()}
    for i, (info, hours, defaulted) in enumerate(INTERVAL_CASES):
        assert got[f"K{i}"] == (hours, defaulted), info
    audit = {r.feed_key for r in ingest.interval_fallback_audit(feed).collect()}
    assert audit == {f"K{i}" for i, c in enumerate(INTERVAL_CASES) if c[2]}


MARKETS = [
    ("okx", "A", {"symbol": "A/USDT:USDT", "swap": True, "linear": True, "settle": "USDT"}),
    ("okx", "B", {"symbol": "B/USDT:USDT", "swap": True, "linear": True, "settle": "USDT", "active": None}),
    ("okx", "C", {"symbol": "C/USDT:USDT", "swap": True, "linear": True, "settle": "USDT", "active": False}),
    ("okx", "D", {"symbol": "D/USDT:USDT", "swap": True, "linear": True, "settle": "USDT", "active": True}),
    ("okx", "E", {"symbol": "E/USDC:USDC", "swap": True, "linear": True, "settle": "USDC"}),
    ("okx", "F", {"symbol": "F/USDT:USDT", "swap": "true", "linear": True, "settle": "USDT"}),
    ("okx", "A", {"symbol": "A/USDT:USDT", "swap": True, "linear": True, "settle": "USDT"}),
]


def test_eligible_markets(spark):
    rows = ingest.eligible_markets(markets_frame(spark, MARKETS)).collect()
    assert sorted(r.market_id for r in rows) == ["A", "D"]


def _snapshot(spark, rates, mode="batch", tickers=(), ois=(), markets=MARKETS):
    feed = feed_frame(spark, [payload(7, "okx", 1704067200000, mode, rates, tickers, ois)])
    mk = markets_frame(spark, markets)
    return (
        {r.feed_key: r for r in ingest.venue_snapshot(feed, mk).collect()},
        {r.key: r for r in ingest.quarantine_payloads(feed, mk).collect()},
    )


def test_record_conversion(spark):
    rates = [
        rate_entry("nosym", symbol=None, rate="0.0001"),
        rate_entry("norate", rate=None),
        rate_entry("zero", rate="0"),
        rate_entry("padded", rate="  0.0001 "),
        rate_entry("sci", rate="1e-4"),
        rate_entry("junk", rate="abc"),
        rate_entry("nanrate", rate="NaN"),
        rate_entry("next0", rate="0.0001", nextFundingRate="0", predictedRate="0.0002"),
        rate_entry("next0nopred", rate="0.0001", nextFundingRate="0"),
        rate_entry("pred0", rate="0.0001", predictedRate="0"),
        rate_entry("ts0", rate="0.0001", fundingTimestamp="0", nextFundingTimestamp="1704096000000"),
        rate_entry("oi0", rate="0.0001", markPrice="5"),
        rate_entry("oiamt", rate="0.0001", markPrice="5"),
        rate_entry("oimark0", rate="0.0001", markPrice="0"),
        rate_entry("badmark", rate="0.0001", markPrice="--"),
        rate_entry("nativeid", symbol="X/USDT:USDT", rate="0.0001"),
    ]
    tickers = [{"key": "zero", "quoteVolume": "2500000"}, {"key": "nativeid", "quoteVolume": "7"}]
    ois = [
        {"key": "oi0", "openInterestValue": "0", "openInterestAmount": "10"},
        {"key": "oiamt", "openInterestValue": None, "openInterestAmount": "10"},
        {"key": "oimark0", "openInterestValue": None, "openInterestAmount": "10"},
    ]
    rows, bad = _snapshot(spark, rates, tickers=tickers, ois=ois)
    assert "nosym" not in rows and "norate" not in rows
    assert rows["zero"].funding_rate == 0.0 and rows["zero"].apy_norm == 0.0
    assert rows["zero"].volume_24h_usd == 2.5e6
    assert rows["padded"].funding_rate == 0.0001 and rows["sci"].funding_rate == 0.0001
    assert bad["junk"].reason == "bad_rate" and bad["nanrate"].reason == "bad_rate"
    assert "junk" not in rows and bad["badmark"].reason == "bad_number"
    assert rows["next0"].predicted_rate == 0.0002
    assert rows["next0nopred"].predicted_rate is None
    assert rows["pred0"].predicted_rate == 0.0
    assert rows["ts0"].next_funding_ts == dt.datetime(2024, 1, 1, 8)
    assert rows["oi0"].open_interest_usd == 0.0
    assert rows["oiamt"].open_interest_usd == 50.0
    assert rows["oimark0"].open_interest_usd is None
    assert rows["nativeid"].symbol_canonical == "X/USDT:USDT"
    assert rows["nativeid"].volume_24h_usd == 7.0
    assert rows["sci"].volume_24h_usd is None
    assert rows["zero"].ts_utc == dt.datetime(2024, 1, 1)


def test_routing_by_mode(spark):
    rates = [rate_entry("A/USDT:USDT", rate="0.0001"), rate_entry("C/USDT:USDT", rate="0.0001")]
    batch, _ = _snapshot(spark, rates, mode="batch")
    per_symbol, _ = _snapshot(spark, rates, mode="per_symbol")
    unsupported, _ = _snapshot(spark, rates, mode="unsupported")
    assert set(batch) == {"A/USDT:USDT", "C/USDT:USDT"}
    assert set(per_symbol) == {"A/USDT:USDT"}
    assert unsupported == {}


def test_repeated_payloads_count_once_and_counts(spark):
    rates = [rate_entry("A/USDT:USDT", rate="0.0001"), rate_entry("B", rate="x")]
    p = payload(9, "okx", 1704067200000, "per_symbol", rates)
    empty = payload(10, "okx", 1704067245000, "unsupported", None)
    feed = feed_frame(spark, [p, p, empty])
    mk = markets_frame(spark, MARKETS)
    assert ingest.venue_snapshot(feed, mk).count() == 1
    counts = {r.tick_id: r for r in ingest.ingest_counts(feed, mk).collect()}
    assert (counts[9].rows_produced, counts[9].quarantined) == (1, 0)
    assert (counts[9].symbols_attempted, counts[9].symbols_ok) == (2, 1)
    assert (counts[10].rows_produced, counts[10].symbols_attempted) == (0, None)
    lat = ingest.delivery_latency(feed).first()
    assert (lat.n_payloads, lat.n_redelivered, lat.mean_latency_s) == (2, 1, pytest.approx(1.0))


def test_snapshot_all_uses_each_venue_newest_payload(spark):
    older = payload(1, "okx", 1704067200000, "batch", [rate_entry("OLD", rate="0.0001")])
    tie_big = payload(3, "okx", 1704067245000, "batch", [rate_entry("BIG", rate="0.0001")])
    tie_small = payload(2, "okx", 1704067245000, "batch", [rate_entry("SMALL", rate="0.0001")])
    empty_newest = payload(5, "gate", 1704067290000, "unsupported", None)
    gate_older = payload(4, "gate", 1704067200000, "batch", [rate_entry("GOLD", rate="0.0001")])
    feed = feed_frame(spark, [older, tie_big, tie_small, empty_newest, gate_older, tie_small])
    rows = ingest.snapshot_all(feed, markets_frame(spark, MARKETS)).collect()
    assert [(r.exchange, r.symbol_canonical) for r in rows] == [("okx", "SMALL")]


def test_only_per_symbol_entries_meet_the_market_catalogue(spark, sf001):
    from fundingspark.operators import ingest
    from fundingspark.sources.tables import read_feed_ticks, read_markets

    routed = ingest.routed_entries(read_feed_ticks(spark, sf001), read_markets(spark, sf001))
    plan = routed._jdf.queryExecution().optimizedPlan().toString()
    batch_side, joined = plan.split("Join LeftSemi")
    assert "= batch)" in batch_side and "= per_symbol)" not in batch_side and "= per_symbol)" in joined
