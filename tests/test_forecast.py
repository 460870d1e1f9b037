"""Payout forecasts: the payouts they cover, their error, and what they may know."""

import pytest
from pyspark.sql import functions as F

from fundingspark.operators.forecast import payout_forecast
from fundingspark.plans.research import HELD_OUT_PAYOUTS_SQL, payout_forecast_job
from tests.oracle import assert_same_bag
from tests.rows import at, funding_frame, funding_row


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_payouts_and_error(spark, data_root, folder):
    got = payout_forecast_job(spark, f"{data_root}/{folder}").persist()
    assert_same_bag(got.drop("forecast_rate"), f"{data_root}/{folder}", HELD_OUT_PAYOUTS_SQL)
    off = [F.avg(F.abs(F.col(c) - F.col("settled_rate"))) for c in ("forecast_rate", "last_rate")]
    n, forecast, last = got.agg(F.count("forecast_rate"), *off).first()
    assert n == got.count()
    assert n < 100 or forecast <= 1.1 * last


def test_a_forecast_ignores_rows_after_its_time(spark):
    # Made-up series: payout at 20:00, last rate known at 19:00; the sole row before that is hours old.
    due = {"next_funding_ts": at(20, 0)}
    rows = [
        funding_row(at(0, 0), "okx", "BTC", 0.0001, 8, **due),
        funding_row(at(15, 0), "okx", "BTC", 0.0004, 8, **due),
        funding_row(at(16, 0), "okx", "BTC", float("nan"), 8, **due),
        funding_row(at(19, 0, 1), "okx", "BTC", 0.5, 8, **due),
        funding_row(at(19, 50), "okx", "BTC", 0.0007, 8, **due),
        funding_row(at(20, 0), "okx", "BTC", 0.9, 8),
    ]
    (row,) = payout_forecast(funding_frame(spark, rows)).collect()
    assert (row.payout_ts, row.settled_rate, row.last_rate, row.forecast_rate) == (at(20, 0), 0.0007, 0.0004, 0.0004)
    assert payout_forecast(funding_frame(spark, [])).count() == 0


def test_steady_reversion_is_learned(spark):
    # Made-up venue: every evening's rate jumps an hour before its payout and is back at the mean when it settles.
    import datetime as dt

    rows = []
    for day in range(12):
        for symbol in range(12):
            usual, due = 0.0001 * (symbol + 1), at(20, 0) + dt.timedelta(days=day)
            for hours, rate in ((18, usual), (10, usual), (6, usual), (1, usual + 0.001), (0.1, usual)):
                moment = due - dt.timedelta(hours=hours)
                rows.append(funding_row(moment, "okx", f"S{symbol}", rate, 8, next_funding_ts=due))
    got = payout_forecast(funding_frame(spark, rows)).collect()
    assert len(got) >= 60
    assert sum(abs(r.forecast_rate - r.settled_rate) for r in got) < 0.5 * sum(abs(r.last_rate - r.settled_rate) for r in got)
