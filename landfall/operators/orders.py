"""Order reports: latest orders, duplicates, totals, top-k, skew and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.functions.time import utc_day
from landfall.operators.sizing import in_parts
from landfall.operators.staging import as_table, materialized
from landfall.records import TOTAL_TYPE

ARRIVAL = ["landed_at", "file_path", "line_no"]


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: its last good line in arrival order, and its copies.

    The lines are shuffled before they are reduced, as in ``duplicate_order_ids``.
    """
    lines = materialized(orders.select("order_id", "customer_id", "amount", *ARRIVAL))
    return in_parts(lines, lines.count(), "order_id").groupBy("order_id").agg(
        F.max(F.struct(*ARRIVAL, "customer_id", "amount")).alias("v"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        "order_id", "v.customer_id", "v.amount", "v.landed_at", "v.file_path", "v.line_no",
        "copies",
    )


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids on two or more good lines, and whether the copies disagree.

    Most ids occur once, so that no task can reduce its lines before the shuffle. They are shuffled first,
    into parts whose ids a task can hold.
    """
    lines = materialized(orders.select("order_id", "customer_id", "amount", "landed_at"))
    return (
        in_parts(lines, lines.count(), "order_id").groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("amount").alias("amounts"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("lines") >= 2)
    )


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Good orders whose customer id has no good customer line anywhere."""
    known = as_table(customers.select(F.col("id").alias("customer_id")).distinct())
    return orders.join(known, "customer_id", "left_anti").select(
        "file_path", "line_no", "order_id", "customer_id", "amount", "landed_at"
    )


def enrich_inner(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Every good order line with the final version of its customer (inner join)."""
    dim = as_table(latest.select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        "city",
    ))
    return orders.join(dim, "customer_id").select(
        "order_id", "customer_id", "customer_name", "city", "amount", "file_path", "line_no"
    )


def city_totals(enriched: DataFrame) -> DataFrame:
    """Orders and amount per customer city."""
    return enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount_total"),
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Per customer id: good order lines, distinct orders, amount, first and last landing."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("order_id").alias("order_ids"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount_total"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """Per UTC landing day: lines, distinct orders, distinct customers and amount."""
    return orders.groupBy(utc_day("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("order_id").alias("order_ids"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount_total"),
    )


def top_customers(totals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customer ids with the largest total amount (ties by id).

    ``orderBy`` + ``limit`` plans as a top-k: each task keeps its own k best rows
    and only those are merged, so the numbering window sees at most k rows.
    """
    top = totals.orderBy(F.col("amount_total").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("amount_total").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "amount_total",
        "orders",
    )


def _lines_per_customer(orders: DataFrame) -> DataFrame:
    """Order lines per customer id, stored because reports read them twice."""
    return materialized(orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines")))


def hot_keys(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` join keys with the most order lines, and their share of all lines.

    The total adds up the counts per key, so the orders are read once.
    """
    counts = _lines_per_customer(orders)
    total = counts.select(F.sum("lines")).scalar()
    top = counts.orderBy(F.col("lines").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("lines").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
    )


def approx_daily_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per UTC landing day (HyperLogLog++)."""
    return orders.groupBy(utc_day("landed_at").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("double").alias("customers_est")
    )


def approx_amount_quantiles(
    orders: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of good order amounts; each is one of the amounts.

    ``percentile_approx`` merges per-task summaries, with rank error at most
    1/accuracy of the count.
    """
    pct = F.percentile_approx("amount", list(qs), accuracy)
    row = orders.agg(pct.alias("p"))
    qarr = F.array(*[F.lit(q).cast("double") for q in qs])
    return row.select(F.inline(F.arrays_zip(qarr.alias("q"), F.col("p").alias("amount"))))


def heavy_customers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids carrying at least ``share`` of good order lines.

    Counting per key is a partial aggregation, so it is exact and still cheap:
    every task reduces its rows to one count per key before the shuffle.
    """
    counts = _lines_per_customer(orders)
    total = counts.select(F.sum("lines")).scalar()
    return counts.filter(F.col("lines") >= F.lit(share) * total).select(
        "customer_id", F.col("lines").cast("double").alias("lines_est")
    )
