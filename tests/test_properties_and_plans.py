"""Invariants of the operators and the shape of their physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from fundingspark.operators import anomaly, approx, recency, sequence, spreads
from fundingspark.operators.model import anomaly_persistence_predictions
from fundingspark.sources import history
from fundingspark.sources.tables import read_feed_ticks, read_funding
from tests.oracle import norm


def bag(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def funding(spark, data_root):
    return read_funding(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def end(funding):
    return recency.history_end(funding)


def test_results_do_not_depend_on_partitioning(funding, end):
    shuffled = funding.repartition(13, "symbol_canonical").orderBy(F.rand(7))
    assert bag(anomaly.anomaly_candidates(funding, end)) == bag(anomaly.anomaly_candidates(shuffled, end))
    assert bag(spreads.breakeven_epochs(funding, end)) == bag(spreads.breakeven_epochs(shuffled, end))
    assert bag(sequence.anomaly_episodes(funding)) == bag(sequence.anomaly_episodes(shuffled))


@pytest.mark.parametrize("chunk", [1, 13, 24 * 60])
def test_sequences_do_not_depend_on_chunk_width(funding, chunk):
    assert bag(sequence.anomaly_episodes(funding, chunk_minutes=chunk)) == bag(
        sequence.anomaly_episodes(funding)
    )
    assert bag(sequence.interval_changes(funding, chunk_minutes=chunk)) == bag(
        sequence.interval_changes(funding)
    )
    assert bag(sequence.reversion_ar1_fit(funding, chunk_minutes=chunk)) == bag(
        sequence.reversion_ar1_fit(funding)
    )


def test_candidates_are_latest_rows_and_thresholds_only_remove(funding, end):
    latest = bag(recency.latest_funding(funding, end))
    base = bag(anomaly.anomaly_candidates(funding, end))
    assert set(base) <= set(latest)
    for kwargs in ({"abs_apy": 1.0}, {"min_vol": 5e6}, {"persist_n": 4}):
        stricter = bag(anomaly.anomaly_candidates(funding, end, **kwargs))
        assert set(stricter) <= set(base)


def test_candidates_sorted_by_absolute_apy(funding, end):
    values = [abs(r.apy_norm) for r in anomaly.anomaly_candidates(funding, end).collect()]
    assert values == sorted(values, reverse=True)


def test_live_spreads_with_gates_off_pair_the_delta_extremes(spark, funding, end):
    from fundingspark.operators import live as live_ops

    latest = recency.latest_funding(funding, end)
    open_pairs = live_ops.live_spreads(latest, 0, 0, 0, 0).select(
        F.col("symbol").alias("symbol_canonical"), "short_venue", "long_venue"
    )
    delta = spreads.cross_exchange_delta(funding, end).select(
        "symbol_canonical", F.col("venue_max").alias("short_venue"), F.col("venue_min").alias("long_venue")
    )
    assert bag(open_pairs) == bag(delta)


def test_sorted_outputs(funding, end):
    be = [r.breakeven_epochs for r in spreads.breakeven_epochs(funding, end).collect()]
    assert be == sorted(be)
    d = [r.delta_apy for r in spreads.cross_exchange_delta(funding, end).collect()]
    assert d == sorted(d, reverse=True)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_history_prunes_partitions(spark, sf001, tmp_path):
    root = str(tmp_path / "h")
    history.partitioned_append(spark, read_funding(spark, sf001), root)
    stored = history.read_history(spark, root)
    plan = _plan(recency.latest_funding(stored, recency.history_end(stored)))
    assert "PartitionFilters: [" in plan and "make_date(year" in plan


def test_approximate_results_within_bounds(spark, funding, sf001):
    exact = {
        r.exchange: r.n
        for r in funding.groupBy("exchange").agg(F.countDistinct("symbol_canonical").alias("n")).collect()
    }
    for r in approx.approx_symbols_per_venue(funding).collect():
        assert abs(r.symbols_est - exact[r.exchange]) <= 0.05 * exact[r.exchange]

    values = {}
    for r in funding.filter(~F.isnan("apy_norm")).select(
        "exchange", F.to_date("ts_utc").alias("day"), "apy_norm"
    ).collect():
        values.setdefault((r.exchange, r.day), []).append(r.apy_norm)
    for r in approx.approx_apy_quantiles(funding).collect():
        vals = sorted(values[(r.exchange, r.day)])
        n = len(vals)
        assert r.n_rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-int(q * n * 1e9) // int(1e9))
            slack = -(-n // 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack

    feed = read_feed_ticks(spark, sf001)
    lat = {}
    for r in feed.select("tick_id", "exchange", "ts_ms", "landed_at").distinct().collect():
        secs = (r.landed_at.timestamp() * 1e6 - r.ts_ms * 1000) / 1e6
        lat.setdefault(r.exchange, []).append(round(secs, 6))
    for r in approx.approx_latency_quantiles(feed).collect():
        vals = sorted(lat[r.exchange])
        assert r.n_payloads == len(vals)
        for got in (r.p50, r.p95, r.p99):
            assert round(got, 6) in vals


def test_persistence_model_beats_majority_class(spark, data_root):
    rows = anomaly_persistence_predictions(read_funding(spark, os.path.join(data_root, "sf0.1"))).collect()
    assert len(rows) > 100
    accuracy = sum(r.predicted == r.persisted for r in rows) / len(rows)
    majority = max(sum(r.persisted for r in rows), sum(not r.persisted for r in rows)) / len(rows)
    assert accuracy > majority


def test_heavy_series_finds_a_hot_key(spark):
    import datetime as dt

    from tests.rows import funding_frame, funding_row

    # Made-up history: one series holds about a third of all rows.
    base = dt.datetime(2024, 1, 1)
    rows = [funding_row(base + dt.timedelta(seconds=45 * i), "okx", "HOT", 0.0001, 8) for i in range(300)]
    for s in range(60):
        rows += [
            funding_row(base + dt.timedelta(seconds=45 * i), "bybit", f"S{s}", 0.0001, 8)
            for i in range(10)
        ]
    heavy = approx.approx_heavy_series(funding_frame(spark, rows), share=0.02).collect()
    assert [(r.exchange, r.symbol_canonical, r.rows_est) for r in heavy] == [("okx", "HOT", 300)]


def test_runs_on_a_hot_series_match_a_plain_pass(spark):
    import datetime as dt
    import math
    import random

    from tests.rows import funding_frame, funding_row

    # Made-up hot series: thousands of polls, repeated times, NaN rates, missing volumes.
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        ts = base + dt.timedelta(seconds=20 * (i // 2))
        rate = rng.choice([0.0001, 0.0003, 0.0006, -0.0007, float("nan")])
        vol = rng.choice([None, 1e6, 3e6, 5e6])
        rows.append(funding_row(ts, "okx", "HOT", rate, 8, vol))
    df = funding_frame(spark, rows)

    def key(r):
        tie = [r[3], r[4]] + [(-math.inf if v is None else v) for v in r[5:]]
        return [(math.inf if isinstance(v, float) and math.isnan(v) else v) for v in tie]

    best = {}
    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    episodes, start, count, prev_hot = [], None, 0, False
    for ts in sorted(best):
        r = best[ts]
        apy = r[11]
        hot = (not math.isnan(apy)) and abs(apy) >= 0.5 and (r[10] or 0.0) >= 2e6
        if hot and not prev_hot:
            start, count = ts, 0
        if hot:
            count += 1
        if prev_hot and not hot:
            episodes.append((start, count))
        prev_hot = hot
    if prev_hot:
        episodes.append((start, count))

    for chunk in (1, 5, 60):
        got = sorted(
            (r.start_ts, r.n_obs)
            for r in sequence.anomaly_episodes(df, chunk_minutes=chunk).collect()
        )
        assert got == sorted(episodes), chunk
