"""Exact writes into the target, and replacing it while others read."""

import collections
from datetime import timedelta
from decimal import Decimal

import pytest

from helpers import T0
from landfall.records import TARGET_COLUMNS
from landfall.sinks.tables import TargetTable

JOINED = "order_id int, customer_id int, customer_name string, city string, amount decimal(18,2), emitted_at timestamp"


def row(n, name="Ann"):
    return n, 1, name, "Oslo", Decimal("1.50")


def read(df):
    return collections.Counter(tuple(r) for r in df.select(*TARGET_COLUMNS).collect())


@pytest.mark.parametrize("partitions", [1, 7])
def test_writes_hold_exactly_their_rows(spark, tmp_path, partitions):
    # Two seconds an interval: 25 rows in the first, 10 in the next, 1 much later, 1 that can't be stored.
    millis = [i * 79 for i in range(25)] + [2000 + i for i in range(10)] + [99_999]
    rows = [(*row(i), T0 + timedelta(milliseconds=m)) for i, m in enumerate(millis)] + [(*row(99, "x" * 300), T0)]
    target = TargetTable(spark, str(tmp_path / "t"))
    joined = spark.createDataFrame(rows, JOINED).repartition(partitions)
    assert target.publish(joined, "q", 0, 10, 2000) and not target.publish(joined, "q", 0, 10, 2000)
    got = sorted(tuple(r) for r in target.writes().collect())
    start = [t.replace(tzinfo=None) for t in (T0, T0 + timedelta(seconds=2), T0 + timedelta(seconds=98))]
    assert [(t.replace(tzinfo=None), no, n) for t, no, n in got] == [
        (start[0], 1, 10), (start[0], 2, 10), (start[0], 3, 5), (start[1], 1, 10), (start[2], 1, 1)]
    assert target.contents().count() == 36 and target.quarantined().count() == 1
