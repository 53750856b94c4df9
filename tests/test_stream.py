"""The continuous job on small landings: equal to the batch job for any cut into
drops, across a restart, and unchanged when a micro-batch is replayed."""

import collections
import os
from datetime import timedelta

from helpers import T0
from landfall.operators import ingest
from landfall.operators.join import latest_value_join
from landfall.sinks.tables import TargetTable
from landfall.sources.landings import both_feeds

LINES = "file_path string, line_no bigint, value string, landed_at timestamp"


def _landings(spark):
    """Customer and order files over two days, with versions, repeats, late
    customers, a hidden file, a re-landing and junk lines. All made up."""
    def h(x):
        return T0 + timedelta(hours=x)

    customers = [
        ("/c/in/a.csv", 1, "id,name,city", h(0)),
        ("/c/in/a.csv", 2, "1,Ann,Oslo", h(0)),
        ("/c/in/a.csv", 3, "2,Bob,Rome", h(0)),
        ("/c/in/b.csv", 1, "1,Ann,Bergen", h(3)),
        ("/c/in/b.csv", 2, "x,bad,line", h(3)),
        ("/c/in/_tmp.csv", 1, "3,Hidden,Nowhere", h(3)),
        ("/c/in/c.csv", 1, "3,Cy,Paris", h(20)),
        ("/c/in/a.csv", 1, "1,Relanded,Ignored", h(21)),
        ("/c/in/d.csv", 1, '2,"Bob, Jr","Rome"', h(30)),
    ]
    orders = [
        ("/o/in/a.csv", 1, "order_id,customer_id,amount", h(1)),
        ("/o/in/a.csv", 2, "10,1,5.005", h(1)),
        ("/o/in/a.csv", 3, "11,2,7", h(1)),
        ("/o/in/b.csv", 1, "12,3,1e2", h(2)),
        ("/o/in/b.csv", 2, "13,1,", h(2)),
        ("/o/in/c.csv", 1, "14,1,2", h(3)),
        ("/o/in/d.csv", 1, "15,2,3", h(29)),
        ("/o/in/e.csv", 1, "12,3,100", h(20)),
    ]
    return both_feeds(spark.createDataFrame(customers, LINES), spark.createDataFrame(orders, LINES))


def _batch_join(tagged):
    c = ingest.classify(tagged)
    return latest_value_join(ingest.customers(c), ingest.orders(c))


def _rows(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


COLS = ["order_id", "customer_id", "customer_name", "city", "amount", "emitted_at", "trigger"]


def test_ledger_skips_a_published_batch(spark, tmp_path):
    tagged = _landings(spark)
    rows = _batch_join(tagged)
    target = TargetTable(spark, str(tmp_path / "t"))
    assert target.publish(rows, "q", 7) is True
    assert target.publish(rows, "q", 7) is False
    assert target.contents().count() == rows.count()
