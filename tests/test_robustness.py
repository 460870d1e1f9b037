"""Inputs at the edge: constant series, times out of range, a history without anomalies."""

from fundingspark.operators import ingest, model
from tests.rows import at, feed_frame, funding_frame, funding_row, markets_frame, payload, rate_entry


def test_a_time_out_of_range_is_quarantined_alone(spark):
    rates = [
        rate_entry("A", rate="0.0001", fundingTimestamp="1704067200000"),
        rate_entry("B", rate="0.0002", fundingTimestamp="1704067200000000000"),
    ]
    feed = feed_frame(spark, [payload(1, "okx", 1704067200000, "batch", rates)])
    markets = markets_frame(spark, [])
    assert [r.symbol_canonical for r in ingest.venue_snapshot(feed, markets).collect()] == ["A"]
    rejected = ingest.quarantine(ingest.checked_records(feed, markets)).collect()
    assert [(r.key, r.reason) for r in rejected] == [("B", "bad_number")]


def test_a_calm_history_has_no_predictions(spark):
    rows = [funding_row(at(1, m), "okx", "BTC", 0.0001, 8, 5e6) for m in range(10)]
    out = model.anomaly_persistence_predictions(funding_frame(spark, rows))
    assert out.columns == ["exchange", "symbol_canonical", "start_ts", "p_persist", "predicted", "persisted"]
    assert out.count() == 0
