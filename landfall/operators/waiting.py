"""The join that writes every order once: each waits until its customer is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.join import CUSTOMER_SIDE, ORDER_SIDE, with_partners
from landfall.operators.staging import as_table


def last_customers(customers: DataFrame) -> DataFrame:
    """Each key's last customer record in arrival order: key, stamp, file_path, line_no, c."""
    order = F.struct("stamp", "file_path", "line_no")
    last = customers.groupBy("key").agg(F.max_by(F.struct("stamp", "file_path", "line_no", "c"), order).alias("last"))
    return last.select("key", "last.*")


def settle_orders(arr: DataFrame, known: DataFrame, waiting: DataFrame) -> DataFrame:
    """New and waiting orders with the customer that each is written with, if there is one yet.

    ``arr`` holds arrivals (``operators.join.arrivals``), ``known`` each key's last customer before them, and
    ``waiting`` (key, stamp, o) the orders that waited at some time before them. An order that arrives after a
    customer of its key takes the last such customer. Any other takes the first that arrives
    later. Returns key, stamp, o, c, emitted_at, waited; without a customer, the last three are null.
    """
    orders = with_partners(arr).filter(F.col("side") == ORDER_SIDE).select("key", "stamp", "o", F.col("prev_c.rec").alias("before"))
    first = arr.filter(F.col("side") == CUSTOMER_SIDE).groupBy("key").agg(
        F.min_by(F.struct("c", "stamp"), F.struct("stamp", "file_path", "line_no")).alias("first"))
    # Stored, so that Spark may broadcast a small one or split a key that holds many orders.
    customers = as_table(first.join(known.select("key", F.col("c").alias("known")), "key", "full"))
    at_once = F.coalesce("before", "known")
    new = orders.join(customers, "key", "left").select(
        "key", "stamp", "o", F.coalesce(at_once, F.col("first.c")).alias("c"),
        F.when(at_once.isNotNull(), F.col("stamp")).otherwise(F.col("first.stamp")).alias("emitted_at"),
        F.when(at_once.isNotNull(), F.lit(False)).when(F.col("first").isNotNull(), F.lit(True)).alias("waited"))
    # An order whose key was known before these arrivals has been written before.
    released = waiting.join(customers.filter("known IS NULL"), "key").select(
        "key", "stamp", "o", F.col("first.c").alias("c"), F.col("first.stamp").alias("emitted_at"), F.lit(True).alias("waited"))
    return new.unionByName(released)
