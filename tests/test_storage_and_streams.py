"""Stored history round trips and streams that equal their batch results."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fundingspark.operators import live, sequence
from fundingspark.schema import CANONICAL_COLUMNS
from fundingspark.sources import history
from fundingspark.sources.tables import read_feed_ticks, read_funding
from tests.oracle import norm
from tests.rows import at, funding_frame, funding_row, payload, rate_entry


def bag(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fs-test-")


def test_midnight_split_and_round_trip(spark, scratch):
    before = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=1704153599999)
    after = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=1704153600000)
    rows = funding_frame(
        spark,
        [funding_row(before, "okx", "BTC", 0.0001, 8), funding_row(after, "okx", "BTC", 0.0001, 8)],
    )
    counts = history.partitioned_append(spark, rows, scratch).collect()
    assert sorted((r.year, r.month, r.day, r.rows) for r in counts) == [(2024, 1, 1, 1), (2024, 1, 2, 1)]
    assert sorted(os.listdir(f"{history.current_data_path(spark, scratch)}/year=2024/month=01")) == ["day=01", "day=02"]
    back = history.read_history(spark, scratch)
    assert [f.name for f in back.schema.fields][-3:] == ["year", "month", "day"]
    assert bag(back.select(*CANONICAL_COLUMNS)) == bag(rows)
    assert {r.ts_utc for r in back.collect()} == {before, after}


def test_empty_append_writes_nothing_and_missing_store_is_empty(spark, scratch):
    empty = funding_frame(spark, [])
    assert history.partitioned_append(spark, empty, f"{scratch}/h").count() == 0
    folder = history.current_data_path(spark, f"{scratch}/h")
    written = os.listdir(folder) if os.path.exists(folder) else []
    assert not any(n.startswith("year=") for n in written)
    missing = history.read_history(spark, f"{scratch}/nothing-here")
    assert missing.count() == 0 and len(missing.columns) == 15


def test_compaction_drops_copies_only_and_publishes_a_version(spark, scratch, sf001):
    funding = read_funding(spark, sf001)
    history.partitioned_append(spark, funding, scratch)
    history.partitioned_append(spark, funding.limit(500), scratch)
    target = history.compact_history(spark, scratch)
    assert history.current_data_path(spark, scratch) == target
    compacted = history.read_history(spark, scratch).select(*CANONICAL_COLUMNS)
    assert bag(compacted) == bag(funding.distinct())
    day_files = [f for f in os.listdir(f"{target}/year=2026/month=03/day=07") if f.endswith(".parquet")]
    assert len(day_files) <= 2


def test_compaction_splits_a_day_by_rows_however_well_they_compress(spark, scratch):
    rows = [funding_row(at(0, i % 60), "one", f"S{i:04d}", 0.001, 8) for i in range(2000)]
    history.partitioned_append(spark, funding_frame(spark, rows), scratch)
    history.compact_history(spark, scratch, most_file_rows=500)
    stored = history.read_history(spark, scratch)
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_name").count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == 4 and max(sizes) < 1000


def _split_feed(spark, data_dir, folder, parts):
    feed = read_feed_ticks(spark, data_dir).orderBy("landed_at", "tick_id")
    rows = feed.collect()
    size = len(rows) // parts + 1
    paths = []
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        path = f"{folder}/part{i}"
        spark.createDataFrame(chunk, feed.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _same_time_payloads():
    """Made-up payloads of one venue and time; the smaller id has the better claim to shared symbols."""
    ms = 1_704_067_200_000
    large = payload(9, "okx", ms, "batch", [rate_entry(s, rate="0.0009", info={"interval": "8h"}) for s in ("BTC", "ETH")])
    small = payload(3, "okx", ms, "batch", [rate_entry(s, rate="0.0003", info={"interval": "8h"}) for s in ("BTC", "SOL")])
    return large, small


SAME_TIME_RATES = {"BTC": 0.0003, "ETH": 0.0009, "SOL": 0.0003}


def _funding_landing(spark, data_dir, folder, parts):
    funding = read_funding(spark, data_dir)
    split = funding.withColumn("_p", F.abs(F.hash("exchange", "symbol_canonical", "ts_utc")) % parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/p{i}"
        split.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return funding, paths


def _land(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(f"{path}/{f}", f"{landing}/{i}-{f}")


def test_partition_dates_are_utc_in_any_session_zone(spark, scratch):
    before = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=1704153599999)
    after = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=1704153600000)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = funding_frame(
            spark,
            [funding_row(before, "okx", "BTC", 0.0001, 8), funding_row(after, "okx", "BTC", 0.0001, 8)],
        )
        counts = history.partitioned_append(spark, rows, scratch).collect()
        assert sorted((r.year, r.month, r.day) for r in counts) == [(2024, 1, 1), (2024, 1, 2)]
        assert sorted(os.listdir(f"{history.current_data_path(spark, scratch)}/year=2024/month=01")) == ["day=01", "day=02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_breakeven_alerts_append_to_the_alerts_table(spark, scratch, sf001):
    from fundingspark.plans import costs

    path = f"{scratch}/alerts"
    first = costs.breakeven_alerts_job(spark, sf001, alerts_path=path).collect()
    costs.breakeven_alerts_job(spark, sf001, alerts_path=path)
    table = spark.read.parquet(path)
    assert len(first) > 0
    assert table.count() == 2 * len(first)
    assert all(r.breakeven_epochs <= 3 for r in first)
    assert {"title", "message", "priority", "raised_at"} <= set(table.columns)


def test_rows_read_and_appended_during_a_compaction_survive(spark, scratch, sf001, monkeypatch):
    funding = read_funding(spark, sf001)
    history.partitioned_append(spark, funding.limit(400), scratch)
    late = funding.subtract(funding.limit(400)).orderBy("ts_utc", "exchange", "symbol_canonical").limit(30).persist()
    publish = history.publish_version
    seen = []

    def meanwhile(*args):
        seen.append(history.read_history(spark, scratch).count())
        history.partitioned_append(spark, late, scratch)
        publish(*args)

    monkeypatch.setattr(history, "publish_version", meanwhile)
    history.compact_history(spark, scratch)
    assert seen == [400]
    stored = history.read_history(spark, scratch).select(*CANONICAL_COLUMNS)
    assert bag(stored) == bag(funding.limit(400).distinct().union(late))


def test_an_append_that_a_compaction_overtakes_is_repeated(spark, scratch, sf001, monkeypatch):
    funding = read_funding(spark, sf001)
    history.partitioned_append(spark, funding.limit(200), scratch)
    late = funding.subtract(funding.limit(200)).orderBy("ts_utc", "exchange", "symbol_canonical").limit(20).persist()
    write, folders = history.write_days, []

    def slow(rows, path, mode="append"):
        if not folders:
            folders.append(path)
            history.compact_history(spark, scratch)
        write(rows, path, mode)

    monkeypatch.setattr(history, "write_days", slow)
    history.append_days(spark, late, scratch)
    stored = history.read_history(spark, scratch).select(*CANONICAL_COLUMNS)
    assert bag(stored) == bag(funding.limit(200).distinct().union(late))


def test_readers_see_a_store_before_or_after_compaction(spark, scratch, sf001):
    funding = read_funding(spark, sf001)
    history.partitioned_append(spark, funding, scratch)
    history.partitioned_append(spark, funding.limit(100), scratch)
    before = history.read_history(spark, scratch)
    n_before = funding.count() + 100
    history.compact_history(spark, scratch)
    after = history.read_history(spark, scratch)
    assert before.count() == n_before
    assert after.count() == funding.distinct().count()


class Stopped(Exception):
    """Stands for a job that ends at some step."""


def stop(*args, **kwargs):
    raise Stopped


@pytest.mark.parametrize("step", ["write_days", "_day_folders", "_commit"])
def test_a_stopped_append_changes_nothing_and_can_run_again(spark, scratch, sf0001, monkeypatch, step):
    funding = read_funding(spark, sf0001).limit(300).persist()
    history.partitioned_append(spark, funding, scratch)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(history, step, stop)
        history.append_days(spark, funding.limit(20), scratch)
    assert history.read_history(spark, scratch).count() == 300
    history.append_days(spark, funding.limit(20), scratch)
    assert history.read_history(spark, scratch).count() == 320


@pytest.mark.parametrize("step", ["_day_folders", "publish_version", "_commit"])
def test_a_stopped_compaction_loses_nothing_and_can_run_again(spark, scratch, sf0001, monkeypatch, step):
    funding = read_funding(spark, sf0001).persist()
    rows, distinct = funding.count(), funding.distinct().count()
    history.partitioned_append(spark, funding, scratch)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(history, step, stop)
        history.compact_history(spark, scratch)
    assert history.read_history(spark, scratch).count() == rows
    history.compact_history(spark, scratch)
    assert history.read_history(spark, scratch).count() == distinct


def test_compactions_at_once_keep_all_appended_rows_and_untouched_days_their_files(spark, scratch):
    row = lambda hour, symbol: funding_row(at(hour, 0), "one", symbol, 0.001, 8)
    history.partitioned_append(spark, funding_frame(spark, [row(0, "A"), row(0, "A"), row(24, "A")]), scratch)
    first, second = history.rewrite_days(spark, scratch), history.rewrite_days(spark, scratch)
    history.append_days(spark, funding_frame(spark, [row(0, "B")]), scratch)
    history.publish_version(spark, scratch, first)
    history.append_days(spark, funding_frame(spark, [row(0, "C")]), scratch)
    history.publish_version(spark, scratch, second)
    stored = lambda: sorted((r.ts_utc, r.symbol_canonical[0]) for r in history.read_history(spark, scratch).collect())
    assert stored() == [(at(0, 0), "A"), (at(0, 0), "B"), (at(0, 0), "C"), (at(24, 0), "A")]
    before = set(history.live_folders(spark, scratch))
    history.compact_history(spark, scratch)
    after = set(history.live_folders(spark, scratch))
    assert len(before) == 4 and len(after) == 2 and len(before & after) == 1
    assert stored() == [(at(0, 0), "A"), (at(0, 0), "B"), (at(0, 0), "C"), (at(24, 0), "A")]
    history.compact_history(spark, scratch)
    assert set(history.live_folders(spark, scratch)) == after


def test_writers_that_commit_at_once_both_succeed(spark, scratch, monkeypatch):
    history.partitioned_append(spark, funding_frame(spark, [funding_row(at(0, 0), "one", "A", 0.1, 8)]), scratch)
    newest, others = history._newest_version, []

    def overtaken(*args):
        seen = newest(*args)
        if not others:
            others.append("appends between the reading and the writing of a version")
            history.append_days(spark, funding_frame(spark, [funding_row(at(0, 1), "one", "A", 0.1, 8)]), scratch)
        return seen

    monkeypatch.setattr(history, "_newest_version", overtaken)
    history.append_days(spark, funding_frame(spark, [funding_row(at(0, 2), "one", "A", 0.1, 8)]), scratch)
    assert sorted(r.ts_utc for r in history.read_history(spark, scratch).collect()) == [at(0, 0), at(0, 1), at(0, 2)]


def test_live_snapshot_of_a_store_reads_only_the_newest_days(spark, scratch):
    days = [funding_row(at(24 * d, 5), venue, "AAA", 0.001, 8) for d in range(3) for venue in ("one", "two")]
    late = [funding_row(at(72, 5), "two", "AAA", 0.001, 8)]
    history.partitioned_append(spark, funding_frame(spark, days + late), scratch)
    snap = live.live_snapshot(history.read_history(spark, scratch), ["one", "two"])
    assert sorted((r.exchange, r.ts_utc.day) for r in snap.collect()) == [("one", 3), ("two", 4)]
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "EqualTo(ts_utc" in plan
