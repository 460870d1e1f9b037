"""Numeric leaf parsing against a direct statement of the rule (made-up strings)."""

import math
import random
import re

from pyspark.sql import functions as F

from fundingspark.functions.columns import parse_decimal, parse_epoch_ms

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACE = " \t\n\r\f\v"


def decimal_or_none(s):
    if s is None:
        return None
    t = s.strip(SPACE)
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def integer_or_none(s):
    if s is None:
        return None
    t = s.strip(SPACE)
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and abs(int(t)) < 2**63 else None


def random_leaf(rng):
    pieces = ["0", "1", "-", "+", ".", "e", "E", "5", "9", " ", "\t", "x", "NaN", "inf", "1e999", "_"]
    if rng.random() < 0.1:
        return None
    if rng.random() < 0.4:
        return rng.choice(["0", "0.0001", " 1.5 ", "-2e-5", "+3.", ".5", "1e3", "abc", "n/a", "--", "", "NaN",
                           "Infinity", "1_000", "1e999", "0x10", " np.float64(1.0) ", "1704067200000", "7 "])
    return "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 7)))


def test_parsers_match_rules(spark):
    rng = random.Random(7)
    leaves = [random_leaf(rng) for _ in range(600)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(leaves)], "i int, s string")
    got = {
        r.i: (r.d, r.n)
        for r in df.select("i", parse_decimal("s").alias("d"), parse_epoch_ms("s").alias("n")).collect()
    }
    for i, s in enumerate(leaves):
        want_d, want_n = decimal_or_none(s), integer_or_none(s)
        d, n = got[i]
        assert (d is None) == (want_d is None), (s, d, want_d)
        if d is not None:
            assert math.isclose(d, want_d, rel_tol=1e-15), (s, d, want_d)
        assert n == want_n, (s, n, want_n)
    assert df.select(F.count("s")).first()[0] > 0
