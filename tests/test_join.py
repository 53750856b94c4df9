"""The latest-value join on hand-built arrival sequences, one key per case."""

import collections
from decimal import Decimal

from helpers import minutes
from landfall.operators import join as J
from landfall.operators import sizing

# Arrival sequences per key: (kind, version, minute). Expected emissions as
# (order version, customer version). The time to live is 360 minutes.
CASES = {
    1: ("C1@0 O1@1 O2@2", ["O1/C1", "O2/C1"]),
    2: ("O1@0 C1@1", ["O1/C1"]),
    3: ("O1@0 O2@1 C1@2", ["O2/C1"]),
    4: ("C1@0 C2@1 O1@2", ["O1/C2"]),
    5: ("C1@0 O1@1 O2@2 C2@3", ["O1/C1", "O2/C1", "O2/C2"]),
    6: ("C1@0 O1@1 O1@2 C1@3", ["O1/C1", "O1/C1", "O1/C1"]),
    7: ("O1@0 O2@1", []),
    8: ("C1@0 O1@359", ["O1/C1"]),
    9: ("C1@0 O1@360", []),
    10: ("O1@0 C1@420", []),
    11: ("C1@0 O1@300 O2@420", ["O1/C1"]),
    12: ("C1@0 C1@300 O1@600", ["O1/C1"]),
    13: ("C1@0 O1@300 C2@600", ["O1/C1", "O1/C2"]),
}


def _inputs(spark, cases):
    customers, orders = [], []
    for key, (seq, _) in cases.items():
        for i, token in enumerate(seq.split()):
            kind_version, minute = token.split("@")
            kind, version = kind_version[0], int(kind_version[1:])
            path = f"/in/{key}/{i:03d}.csv"
            if kind == "C":
                customers.append((key, f"C{version}", f"city{version}", path, 1, minutes(int(minute))))
            else:
                orders.append((version, key, Decimal(10 * version), path, 1, minutes(int(minute))))
    c = spark.createDataFrame(
        customers, "id int, name string, city string, file_path string, line_no bigint, landed_at timestamp"
    )
    o = spark.createDataFrame(
        orders,
        "order_id int, customer_id int, amount decimal(18,2), file_path string, line_no bigint, "
        "landed_at timestamp",
    )
    return c, o


def _emitted(df):
    return collections.Counter(
        (r.customer_id, f"O{r.order_id}/{r.customer_name}") for r in df.collect()
    )


def test_each_case_alone(spark):
    for key, case in CASES.items():
        c, o = _inputs(spark, {key: case})
        assert _emitted(J.latest_value_join(c, o)) == collections.Counter(
            (key, e) for e in case[1]
        ), case[0]


def test_cases_together_do_not_interact(spark):
    c, o = _inputs(spark, CASES)
    expected = collections.Counter((k, e) for k, (_, es) in CASES.items() for e in es)
    assert _emitted(J.latest_value_join(c, o)) == expected


def test_emission_counts_add_up(spark):
    c, o = _inputs(spark, CASES)
    counts = J.order_emission_counts(c, o)
    total = counts.agg({"emissions": "sum"}).collect()[0][0]
    assert total == J.latest_value_join(c, o).count()
    waits = {(r.customer_id, r.order_id): r.wait_seconds for r in counts.collect() if r.emissions}
    assert waits[(1, 1)] == 0 and waits[(2, 1)] == 60


def test_no_expiry_halves(spark):
    c, o = _inputs(spark, {10: CASES[10], 5: CASES[5]})
    on_order = {(r.customer_id, r.order_id, r.customer_name) for r in J.join_on_order(c, o).collect()}
    assert on_order == {(5, 1, "C1"), (5, 2, "C1")}
    on_customer = [(r.customer_id, r.order_id, r.customer_name) for r in J.join_on_customer(c, o).collect()]
    assert sorted(on_customer) == [(5, 2, "C2"), (10, 1, "C1")]


def test_hot_keys_join_like_others(spark, monkeypatch):
    c, o = _inputs(spark, CASES)
    results = []
    for limit in (J.HOT_KEY_RECORDS, 3, 0):  # no key is hot, some are, all are
        monkeypatch.setattr(J, "HOT_KEY_RECORDS", limit)
        results.append([sorted(map(str, f(c, o).collect())) for f in (J.latest_value_join, J.join_on_order, J.join_on_customer, J.order_emission_counts)])
    assert results[0] == results[1] == results[2]


def test_records_are_shuffled_once(spark):
    c, o = _inputs(spark, CASES)
    for job in (J.latest_value_join, J.join_on_order, J.join_on_customer, J.order_emission_counts):
        plan = job(c, o)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_many_records_are_dealt_into_parts_that_a_task_can_sort(spark, monkeypatch):
    c, o = _inputs(spark, CASES)
    jobs = (J.latest_value_join, J.join_on_order, J.join_on_customer, J.order_emission_counts)
    before = [sorted(map(str, job(c, o).collect())) for job in jobs]
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    records = c.count() + o.count()
    for job, rows in zip(jobs, before):
        joined = job(c, o)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and f", {records})" in plan
        assert sorted(map(str, joined.collect())) == rows
