"""Reports over good records, the landing log, the target table and settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.numbers import amount_loses_precision
from landfall.operators import customers as cust_ops
from landfall.operators import files as file_ops
from landfall.operators import ingest
from landfall.operators import join as J
from landfall.operators import orders as order_ops
from landfall.operators import target as target_ops
from landfall.plans.common import classified, good_customers, good_orders, tables
from landfall.records import ORDER
from landfall.session import checkpoint_root
from landfall.sinks.tables import TargetTable
from landfall.sources import landings
from landfall.sources import settings as settings_src


# Customers


def latest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer dimension: the last good version of each id."""
    return cust_ops.latest_customers(good_customers(spark, tables_dir))


def customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history: every good line as a version with its validity interval."""
    return cust_ops.customer_versions(good_customers(spark, tables_dir))


def customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attributes each later customer version changed."""
    return cust_ops.customer_changes(customer_versions(spark, tables_dir))


def oversize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good customer lines whose text the target table cannot hold."""
    return cust_ops.oversize_values(good_customers(spark, tables_dir))


def incomplete_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good customer lines with an empty name or city."""
    return cust_ops.incomplete_customers(good_customers(spark, tables_dir))


def idle_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers without any good order line."""
    latest = cust_ops.latest_customers(good_customers(spark, tables_dir))
    return cust_ops.idle_customers(latest, good_orders(spark, tables_dir))


# Orders


def latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order id: its last good line and its number of copies."""
    return order_ops.latest_orders(good_orders(spark, tables_dir))


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids on more than one good line, and whether the copies disagree."""
    return order_ops.duplicate_order_ids(good_orders(spark, tables_dir))


def customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id: order lines, distinct orders, amount, first and last landing."""
    return order_ops.customer_totals(good_orders(spark, tables_dir))


def daily_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: order lines, distinct orders and customers, amount."""
    return order_ops.daily_totals(good_orders(spark, tables_dir))


def top_customers_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customer ids with the largest total good order amount."""
    return order_ops.top_customers(order_ops.customer_totals(good_orders(spark, tables_dir)))


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 join keys with the most order lines, and their share."""
    return order_ops.hot_keys(good_orders(spark, tables_dir))


def rounded_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good order lines whose amount text lost precision at two decimals."""
    c = ingest.orders_with_fields(classified(spark, tables_dir, ORDER))
    return c.filter(amount_loses_precision(F.col("amount_text"))).select(
        "file_path", "line_no", "order_id", "amount_text", "amount"
    )


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per UTC landing day."""
    return order_ops.approx_daily_customers(good_orders(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of good order amounts."""
    return order_ops.approx_amount_quantiles(good_orders(spark, tables_dir))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids carrying at least one percent of good order lines."""
    return order_ops.heavy_customers(good_orders(spark, tables_dir))


# Landing log


def relanded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths that landed more than once."""
    return file_ops.relanded_files(tables(spark, tables_dir)["file_drops"])


def late_files(spark: SparkSession, tables_dir: str, lag_seconds: int = 3600) -> DataFrame:
    """Landings of files modified at least an hour before they landed."""
    return file_ops.late_files(tables(spark, tables_dir)["file_drops"], lag_seconds)


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between consecutive read landings per feed."""
    found = landings.discover_input_files(tables(spark, tables_dir)["file_drops"])
    return file_ops.feed_gaps(found.filter(F.col("status") == "read"))


# Target table


def _target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir)["customer_order"]


def target_city_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount per city of the target as stored."""
    return target_ops.city_totals(_target(spark, tables_dir))


def target_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows written more than once."""
    return target_ops.duplicates(_target(spark, tables_dir))


def dedupe_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target rewritten without exact duplicates, as stored."""
    target = TargetTable(spark, f"{checkpoint_root(spark)}/dedupe-{uuid.uuid4().hex}", _target(spark, tables_dir))
    target.rewrite(target_ops.dedupe, "dedupe", 0)
    return target.contents()


def _emitted_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.join_with_ttl_ordered(good_customers(spark, tables_dir), good_orders(spark, tables_dir))


def reconcile_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target's rows for this run's orders against what the join emits."""
    return target_ops.reconcile(_target(spark, tables_dir), _emitted_ordered(spark, tables_dir))


def upsert_target_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target rewritten with the run merged in by order id, as stored."""
    target = TargetTable(spark, f"{checkpoint_root(spark)}/upsert-{uuid.uuid4().hex}", _target(spark, tables_dir))
    run = _emitted_ordered(spark, tables_dir)
    target.rewrite(lambda rows: target_ops.upsert_by_order(rows, run), "upsert", 0)
    return target.contents()


def customer_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every emission of each order id in sequence, with changes flagged."""
    return target_ops.order_history(_emitted_ordered(spark, tables_dir))


# Settings


def check_job_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's settings: the values the job reads and their status."""
    return settings_src.check_job_settings(tables(spark, tables_dir)["job_settings"])
