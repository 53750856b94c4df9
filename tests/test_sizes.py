"""Large inputs: steps run once, in parts that a task can hold."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import T0
from landfall.operators import join, orders, sizing

EMITTED = (
    "order_id int, customer_id int, customer_name string, city string, amount decimal(18,2), emitted_at timestamp, "
    "trigger string, _side int, _file_path string, _line_no bigint"
)


def emissions(spark, n=12, ids=3):
    rows = [
        (i % ids, 1, "Ann" if i < n // 2 else "Eve", "Oslo", Decimal(1), T0 + timedelta(minutes=i // 2), "order", 1, "/in/a.csv", i)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, EMITTED)


def counted(spark, df):
    """``df``, and the number of times that its rows were computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(order_id):
        seen.add(1)
        return order_id

    return df.withColumn("order_id", F.udf(count, "int")("order_id")), seen


def test_parts_are_small_enough_for_a_task(spark):
    df = spark.range(10, numPartitions=1)
    assert sizing.in_parts(df, sizing.ROWS_PER_TASK, "id").rdd.getNumPartitions() == 1
    assert sizing.in_parts(df, sizing.ROWS_PER_TASK + 1, "id").rdd.getNumPartitions() == 8
    assert sizing.in_parts(df, 9 * sizing.ROWS_PER_TASK, "id").rdd.getNumPartitions() == 9


def test_duplicate_ids_are_shuffled_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    rows = [(i % 4, i % 3, Decimal(i % 4), T0 + timedelta(minutes=i)) for i in range(7)]
    found = orders.duplicate_order_ids(spark.createDataFrame(rows, "order_id int, customer_id int, amount decimal(18,2), landed_at timestamp"))
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert sorted(tuple(r)[:4] for r in found.collect()) == [(0, 2, 2, 1), (1, 2, 2, 1), (2, 2, 2, 1)]


def arrived(spark):
    customers = [(1, "Ann", "Oslo", "/in/c.csv", 1, T0), (2, "Bob", "Rome", "/in/c.csv", 2, T0)]
    lines = [(i, 1 + i // 5, Decimal(i), "/in/o.csv", i, T0 + timedelta(minutes=1)) for i in range(6)]
    return (spark.createDataFrame(customers, "id int, name string, city string, file_path string, line_no bigint, landed_at timestamp"),
            spark.createDataFrame(lines, "order_id int, customer_id int, amount decimal(18,2), file_path string, line_no bigint, landed_at timestamp"))


def test_one_sided_joins_carry_one_side(spark):
    for one_sided, unused in ((join.join_on_order, "prev_o"), (join.join_on_customer, "prev_c")):
        assert unused not in one_sided(*arrived(spark))._jdf.queryExecution().optimizedPlan().toString()


def test_segments_are_reduced_to_their_last_row(spark):
    last = join._last_of_segments(join.arrivals(*arrived(spark)))
    assert sorted((r["key"], r["side"], r["line_no"], r["n"]) for r in last.collect()) == [(1, 0, 1, 1), (1, 1, 4, 5), (2, 0, 2, 1), (2, 1, 5, 1)]


def test_rows_of_hot_keys_are_joined_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(join, "HOT_KEY_RECORDS", 3)
    rows = spark.createDataFrame([(1, i) for i in range(5)] + [(2, 5), (3, 6)], "key int, n int")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "key int, v string")
    joined = join.join_by_key(rows, table)
    assert "rightHint=(strategy=broadcast)" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["n"], r["v"]) for r in joined.collect()) == [*((i, "a") for i in range(5)), (5, "b")]


def test_lines_are_shuffled_before_the_last_of_an_order_is_taken(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    found = orders.latest_orders(arrived(spark)[1])
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert sorted((r["order_id"], r["line_no"], r["copies"]) for r in found.collect()) == [(i, i, 1) for i in range(6)]
