"""A repeated scan changes nothing; overrides correct epoch lengths and annualised rates."""

import tempfile
from fundingspark.plans.scan import scan_cycle_job
from fundingspark.sources import history
from tests.rows import at


def test_a_second_scan_appends_no_row_and_no_alert(spark, sf0001):
    root = tempfile.mkdtemp(prefix="fs-test-")

    def scan():
        pairs = sorted(map(tuple, scan_cycle_job(spark, sf0001, root).collect()))
        return pairs, history.read_history(spark, f"{root}/history").count(), spark.read.parquet(f"{root}/alerts").count()

    first = scan()
    assert first[1] > 0
    assert first[2] == sum(p[-1] for p in first[0])
    assert scan() == first
