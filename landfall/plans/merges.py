"""Incremental maintenance of the customer dimension and history tables.

The tables are built from the landings before a start time, then each later
batch of landings (in landing order) is merged in. Every merge writes a new
version of the table to the shared folder and the next merge reads it back, so
each step starts from stored data, as a scheduled job would.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import customers as cust_ops
from landfall.plans.common import good_customers
from landfall.session import checkpoint_root

# Landing time before which the tables are built in one go.
BUILD_BEFORE = datetime(2026, 3, 16, tzinfo=timezone.utc)
# Later landings are merged in batches cut at these landing times.
MERGE_CUTS = (datetime(2026, 3, 24, tzinfo=timezone.utc),)


def _batches(customers: DataFrame) -> list[DataFrame]:
    bounds = [BUILD_BEFORE, *MERGE_CUTS]
    out = []
    for lo, hi in zip(bounds, [*bounds[1:], None]):
        cond = F.col("landed_at") >= F.lit(lo)
        if hi is not None:
            cond = cond & (F.col("landed_at") < F.lit(hi))
        out.append(customers.filter(cond))
    return out


def _maintain(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    build: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    root = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    customers = good_customers(spark, tables_dir)
    table = build(customers.filter(F.col("landed_at") < F.lit(BUILD_BEFORE)))
    version = 0
    table.write.parquet(os.path.join(root, f"v={version}"))
    for batch in _batches(customers):
        current = spark.read.parquet(os.path.join(root, f"v={version}"))
        version += 1
        merge(current, batch).write.parquet(os.path.join(root, f"v={version}"))
    return spark.read.parquet(os.path.join(root, f"v={version}"))


def merge_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-customer table after building it and merging later batches by id."""
    return _maintain(
        spark, tables_dir, "customer-dimension", cust_ops.latest_customers, cust_ops.merge_dimension
    )


def merge_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer history table after building it and merging later batches."""
    return _maintain(
        spark, tables_dir, "customer-history", cust_ops.customer_versions, cust_ops.merge_history
    )
