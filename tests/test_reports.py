"""Reports on hand-made good records, with results worked out by hand."""

from decimal import Decimal

import pytest

from helpers import minutes
from landfall.operators import customers as cust_ops
from landfall.operators import join as J
from landfall.operators import orders as order_ops

CUSTOMERS = "id int, name string, city string, file_path string, line_no bigint, landed_at timestamp"
ORDERS = "order_id int, customer_id int, amount decimal(18,2), file_path string, line_no bigint, landed_at timestamp"
DAY = 24 * 60


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([
        (1, "Ann", "Oslo", "/c/a.csv", 1, minutes(0)),
        (2, "", "Rome", "/c/a.csv", 2, minutes(0)),
        (3, "n" * 256, "", "/c/a.csv", 3, minutes(0)),
        (1, "Ann", "Bergen", "/c/b.csv", 1, minutes(500)),
    ], CUSTOMERS)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([
        (10, 1, Decimal("5.00"), "/o/a.csv", 1, minutes(10)),
        (10, 1, Decimal("6.00"), "/o/a.csv", 250_000, minutes(10)),
        (11, 1, Decimal("1.50"), "/o/b.csv", 1, minutes(DAY + 5)),
        (12, 2, Decimal("6.50"), "/o/b.csv", 2, minutes(DAY + 5)),
        (13, 3, Decimal("2.00"), "/o/b.csv", 3, minutes(DAY + 5)),
        (14, 9, Decimal("4.00"), "/o/b.csv", 4, minutes(DAY + 5)),
    ], ORDERS)


def _rows(df, *names):
    return sorted(tuple(r[n] for n in names) for r in df.collect())


def test_totals_and_heavy_keys(customers, orders):
    totals = order_ops.customer_totals(orders)
    assert _rows(totals, "customer_id", "orders", "order_ids", "amount_total") == [
        (1, 3, 2, Decimal("12.50")), (2, 1, 1, Decimal("6.50")), (3, 1, 1, Decimal("2.00")), (9, 1, 1, Decimal("4.00"))]
    assert _rows(order_ops.top_customers(totals, 2), "rank", "customer_id") == [(1, 1), (2, 2)]
    assert _rows(order_ops.daily_totals(orders), "orders", "order_ids", "customers") == [(2, 1, 1), (4, 4, 4)]
    assert _rows(order_ops.hot_keys(orders, 2), "rank", "customer_id", "lines", "share") == [(1, 1, 3, 0.5), (2, 2, 1, 1 / 6)]
    assert _rows(order_ops.heavy_customers(orders, 0.3), "customer_id", "lines_est") == [(1, 3.0)]
    assert _rows(order_ops.duplicate_order_ids(orders), "order_id", "lines", "customers", "amounts") == [(10, 2, 1, 2)]
    assert _rows(order_ops.orphan_orders(orders, customers), "order_id") == [(14,)]


def test_customer_reports(customers, orders):
    latest = cust_ops.latest_customers(customers)
    assert _rows(order_ops.enrich_inner(orders, latest), "order_id", "city") == [
        (10, "Bergen"), (10, "Bergen"), (11, "Bergen"), (12, "Rome"), (13, "")]
    assert _rows(cust_ops.incomplete_customers(customers), "id") == [(2,), (3,)]
    assert _rows(cust_ops.oversize_values(customers), "id") == [(3,)]
    assert _rows(cust_ops.idle_customers(latest, orders.filter("customer_id != 2")), "id") == [(2,)]


def test_a_file_longer_than_a_line_block_joins_as_one(customers, orders):
    emitted = J.latest_value_join(customers, orders, ttl_seconds=24 * 3600)
    assert _rows(emitted.filter("customer_id = 1"), "order_id", "amount", "city", "trigger") == [
        (10, Decimal("5.00"), "Oslo", "order"), (10, Decimal("6.00"), "Bergen", "customer"),
        (10, Decimal("6.00"), "Oslo", "order"), (11, Decimal("1.50"), "Bergen", "order")]


def test_expiry_tradeoff_agrees_with_the_join(customers, orders):
    hours = [1, 8, 9, 24, 48]
    got = {r.expiry_hours: r for r in J.expiry_tradeoff(customers, orders, hours).collect()}
    assert sorted(got) == hours
    for h in hours:
        counts = J.order_emission_counts(customers, orders, h * 3600)
        lost = counts.filter("emissions = 0").count()
        assert got[h].emitted_rows == J.latest_value_join(customers, orders, h * 3600).count()
        assert (got[h].orders_lost, got[h].orders_emitted) == (lost, 6 - lost)
    # Three customers and one order at first; a day later four orders, and the customers still held.
    assert {h: got[h].peak_slots for h in hours} == {1: 4, 8: 4, 9: 4, 24: 5, 48: 7}
