"""Epoch lengths from ``info`` objects that are put together with a known answer.

The values are made up for the test: numbers, booleans, padded digits, phrases with a unit and
nested objects.  The first key in order whose value has an answer decides.
"""

import json
import random

from fundingspark.operators import ingest
from tests.rows import feed_frame, payload, rate_entry

KEYS = ["interval", "fundingIntervalHours", "fundingInterval", "funding_interval_hours"]

#: Values that state each epoch length, and values that state none.
STATED = {
    1: [1, 1.2, True, "1 Hour", "funding every 1 hour", " 1 "],
    2: [2, 2.99, 2.0, "\t2", "2 hours", "12h", {"note": "2h"}],
    4: [4, 4.7, "+4", "4H", "24h", "every 4h", "4hr", ["4h"]],
    8: [8, 8.0, " 8 ", "08", "8h", "PT8H", "8 hours"],
}
SILENT = [None, False, 0, 0.5, 3, 5, 12, 480, -2, "4.0", "-8", "480", "n/a", "", "h8", {"note": "x"}, ["z"], "x" * 30]


def test_the_first_key_with_an_answer_decides(spark):
    rng = random.Random(20240101)
    infos, expected = [], []
    for _ in range(400):
        info, answer = {"symbol": "8h"}, None
        for key in KEYS:
            if rng.random() < 0.3:
                continue
            hours = rng.choice([None, None, 1, 2, 4, 8])
            info[key] = rng.choice(STATED[hours] if hours else SILENT)
            answer = answer or hours
        shuffled = rng.sample(list(info.items()), len(info))
        infos.append(json.dumps(dict(shuffled)))
        expected.append((answer or 8, answer is None))
    for broken in ("not json", "[1, 2]", "42", "", "{bad"):
        infos.append(broken)
        expected.append((8, True))
    rates = [rate_entry(f"K{i}", rate="0.0001", info=info) for i, info in enumerate(infos)]
    feed = feed_frame(spark, [payload(1, "okx", 1704067200000, "batch", rates)])
    got = {r.feed_key: (r.funding_interval_h, r.defaulted) for r in ingest.funding_interval(feed).collect()}
    assert [got[f"K{i}"] for i in range(len(infos))] == expected
