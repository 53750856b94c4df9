"""The first load of the target, from one export per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators import ingest
from landfall.operators.join import join_by_key
from landfall.operators.staging import as_table, materialized
from landfall.records import TARGET_COLUMNS
from landfall.sinks.tables import TargetTable, split_storable, write_batch


def load_exports(target: TargetTable, customer_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Fill an empty ``target`` with every good order line and the last version of its customer.

    Both inputs are tagged lines of one export each. Orders whose customer has no good line give no row.
    Returns the rows loaded, with the numbers of their order and customer lines. Rejected lines
    go to ``rejects`` beside the target's rows, rows it can't hold to its quarantine.
    """
    customers, orders = ingest.classify(customer_lines), ingest.classify(order_lines)
    write_batch(ingest.rejects(customers).unionByName(ingest.rejects(orders)), f"{target.root}/rejects", 0)
    last = F.max_by(F.struct("name", "city", "line_no"), "line_no").alias("c")
    latest = as_table(ingest.customers(customers).groupBy(F.col("id").alias("key")).agg(last))
    good = materialized(ingest.orders(orders).select("order_id", F.col("customer_id").alias("key"), "amount", "line_no"))
    joined = as_table(join_by_key(good, latest).select(
        "order_id", F.col("key").alias("customer_id"), F.col("c.name").alias("customer_name"), F.col("c.city").alias("city"), "amount",
        "line_no", F.col("c.line_no").alias("customer_line_no")))
    target.publish(joined, "initial-load", 0)
    return split_storable(joined)[0].select(*TARGET_COLUMNS, "line_no", "customer_line_no")
