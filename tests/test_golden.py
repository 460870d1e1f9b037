"""Worked examples on a sixteen-row table (made-up observations)."""

import datetime as dt

import pytest

from fundingspark.operators import anomaly, costs, live, recency, spreads
from tests.rows import at, funding_frame, golden_rows

AS_OF = at(0, 10)


@pytest.fixture(scope="module")
def golden(spark):
    return funding_frame(spark, golden_rows())


def keyed(rows, *cols):
    return {tuple(r[c] for c in cols): r for r in rows}


def test_latest_funding_picks_newest_fresh_row(golden):
    rows = recency.latest_funding(golden, AS_OF).collect()
    got = sorted((r.exchange, r.symbol_canonical, r.ts_utc) for r in rows)
    expected = sorted(
        [
            ("binance", "BTC", at(0, 9, 30)),
            ("okx", "BTC", at(0, 9, 30)),
            ("binance", "ETH", at(0, 9, 30)),
            ("bybit", "ETH", at(0, 9, 30)),
            ("okx", "SOL", at(0, 9, 30)),
            ("bybit", "SOL", at(0, 9, 30)),
            ("binance", "XRP", at(0, 9, 30)),
            ("okx", "XRP", at(0, 9, 30)),
            ("okx", "DOGE", at(0, 9, 30)),
        ]
    )
    assert got == expected


def test_cutoff_is_inclusive_and_stale_rows_drop(golden):
    fresh = recency.fresh_rows(golden, AS_OF).collect()
    times = {(r.exchange, r.symbol_canonical, r.ts_utc) for r in fresh}
    assert ("binance", "ETH", at(0, 5)) in times
    assert ("gate", "SOL", at(0, 4, 59)) not in times


def test_anomaly_candidates_in_order(golden):
    rows = anomaly.anomaly_candidates(golden, AS_OF).collect()
    assert [(r.exchange, r.symbol_canonical) for r in rows] == [("binance", "BTC"), ("binance", "ETH")]


def test_persistence_needs_every_one_of_the_newest_rows(spark):
    from tests.rows import funding_row

    def series(symbol, rates, volumes):
        times = [at(0, 9, 0), at(0, 9, 10), at(0, 9, 20)][3 - len(rates) :]
        return [funding_row(t, "okx", symbol, r, 8, v) for t, r, v in zip(times, rates, volumes)]

    # Made-up series: 0.0005 in eight hours is 55 % a year, 0.0004 is 44 %.
    nan = float("nan")
    rows = (
        series("FLIPS", [0.0005, -0.0006, 0.0005], [3e6] * 3)
        + series("CALM", [0.0005, 0.0004, 0.0005], [3e6] * 3)
        + series("THIN", [0.0005] * 3, [3e6, 1.9e6, 3e6])
        + series("SILENT", [0.0005] * 3, [3e6, None, 3e6])
        + series("SHORT", [0.0005] * 2, [3e6] * 2)
        + series("BROKEN", [0.0007, nan, 0.0007], [2e6] * 3)
        + [funding_row(at(0, 8), "okx", "FLIPS", 0.0, 8, 0.0)]
    )
    funding = funding_frame(spark, rows)
    found = {r.symbol_canonical for r in anomaly.persistent_keys(funding, AS_OF).collect()}
    assert found == {"FLIPS", "BROKEN"}
    newest = keyed(anomaly.qualified_latest(funding, AS_OF).collect(), "symbol_canonical")
    assert {k[0]: (r.ts_utc, r.funding_rate) for k, r in newest.items()} == {
        "FLIPS": (at(0, 9, 20), 0.0005),
        "BROKEN": (at(0, 9, 20), 0.0007),
    }
    ranked = [r.symbol_canonical for r in anomaly.anomaly_candidates(funding, AS_OF).collect()]
    assert ranked == ["BROKEN", "FLIPS"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_persistence_over_whole_tables(spark, data_root, folder):
    from collections import defaultdict

    from fundingspark.sources.tables import read_funding

    funding = read_funding(spark, f"{data_root}/{folder}")
    end = recency.history_end(funding)
    recent = defaultdict(list)
    for row in recency.recent_observations(funding, end).collect():
        recent[row.exchange, row.symbol_canonical].append(row)
    calm = {k for k, rows in recent.items() if any(abs(r.apy_norm) < 0.5 for r in rows)}
    thin = {k for k, rows in recent.items() if any((r.volume_24h_usd or 0) < 2e6 for r in rows)}
    expected = {k: min(rows, key=lambda r: r.rn) for k, rows in recent.items() if len(rows) == 3 and k not in calm | thin}
    got = keyed(anomaly.qualified_latest(funding, end).collect(), "exchange", "symbol_canonical")
    assert {k: r.ts_utc for k, r in got.items()} == {k: r.ts_utc for k, r in expected.items()}
    assert {tuple(r) for r in anomaly.persistent_keys(funding, end).collect()} == set(expected)


def test_cross_exchange_delta(golden):
    rows = spreads.cross_exchange_delta(golden, AS_OF).collect()
    got = [(r.symbol_canonical, r.venue_max, r.venue_min, round(r.delta_apy, 9)) for r in rows]
    assert got == [
        ("SOL", "okx", "bybit", 4.2705),
        ("ETH", "binance", "bybit", 3.504),
        ("BTC", "binance", "okx", 1.314),
        ("XRP", "binance", "binance", 0.0),
    ]


def test_breakeven_epochs(golden):
    rows = spreads.breakeven_epochs(golden, AS_OF).collect()
    got = [
        (r.symbol_canonical, round(r.epoch_yield, 12), r.binding_interval_h, r.breakeven_epochs)
        for r in rows
    ]
    assert [g[0] for g in got] == ["SOL", "BTC", "ETH"]
    assert got[0][1:3] == (0.0039, 8) and got[0][3] == pytest.approx(25 / 39, rel=1e-12)
    assert got[1][1:3] == (0.0006, 4) and got[1][3] == pytest.approx(25 / 6, rel=1e-12)
    assert got[2][1:3] == (0.0004, 1) and got[2][3] == pytest.approx(6.25, rel=1e-12)


def test_breakeven_alerts_only_sol(golden):
    rows = costs.breakeven_alerts(spreads.breakeven_epochs(golden, AS_OF)).collect()
    assert [r.symbol_canonical for r in rows] == ["SOL"]
    assert "SOL" in rows[0].title and "okx" in rows[0].message and "bybit" in rows[0].message
    assert rows[0].priority == 0


def test_live_spreads_on_one_poll(spark, golden):
    snap = golden.filter(golden.ts_utc == at(0, 9, 30))
    rows = live.live_spreads(snap).collect()
    assert [(r.symbol, r.short_venue, r.long_venue) for r in rows] == [("ETH", "binance", "bybit")]
    assert rows[0].delta_apy == pytest.approx(3.504)
    pct = live.percent_view(live.live_spreads(snap)).collect()
    assert (pct[0].apy_short, pct[0].apy_long, pct[0].delta_apy) == (87.6, -262.8, 350.4)


def test_snapshot_summary(golden):
    snap = golden.filter(golden.ts_utc == at(0, 9, 30))
    row = live.snapshot_summary(snap, AS_OF).first()
    assert (row.n_rows, row.n_venues, row.age_seconds) == (9, 3, 30.0)


def test_empty_snapshot_summary(spark, golden):
    row = live.snapshot_summary(golden.limit(0), AS_OF).first()
    assert (row.n_rows, row.n_venues, row.age_seconds) == (0, 0, None)


def test_live_snapshot_takes_each_venue_newest_poll(golden):
    snap = live.live_snapshot(golden, ["binance", "gate"], AS_OF).collect()
    assert {(r.exchange, r.ts_utc) for r in snap} == {("binance", at(0, 9, 30)), ("gate", at(0, 4, 59))}


def test_half_even_rounding(spark):
    from pyspark.sql import functions as F

    from fundingspark.functions.columns import round_half_even_tenth_percent

    df = spark.createDataFrame([(0.0125,), (0.0135,), (-0.0125,)], "x double")
    got = [r[0] for r in df.select(round_half_even_tenth_percent(F.col("x"))).collect()]
    assert got == [1.2, 1.4, -1.2]


def test_tie_rule_prefers_higher_rate_then_nan(spark):
    from tests.rows import funding_row

    t = at(0, 9)
    rows = [
        funding_row(t, "okx", "ADA", 0.0001, 8, 1.0),
        funding_row(t, "okx", "ADA", 0.0003, 8, 1.0),
        funding_row(t, "okx", "ADA", float("nan"), 8, 1.0),
    ]
    latest = recency.latest_funding(funding_frame(spark, rows), at(0, 10)).first()
    assert latest.funding_rate != latest.funding_rate
    ranked = recency.recent_observations(funding_frame(spark, rows), at(0, 10), n=3).orderBy("rn")
    rates = [r.funding_rate for r in ranked.collect()]
    assert rates[1:] == [0.0003, 0.0001]
    assert isinstance(AS_OF, dt.datetime)


def test_rows_after_as_of_are_excluded(golden):
    early = at(0, 8, 50)
    fresh = recency.fresh_rows(golden, early).collect()
    assert fresh and all(r.ts_utc <= early for r in fresh)
    assert all(r.ts_utc >= at(0, 3, 50) for r in fresh)
    latest = recency.latest_funding(golden, early).collect()
    assert {(r.exchange, r.symbol_canonical): r.ts_utc for r in latest}[("binance", "BTC")] == at(0, 8, 45)
