"""The continuous job in the form that neither loses nor repeats an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.join import CUSTOMER_SIDE, arrivals
from landfall.operators.staging import materialized
from landfall.operators.waiting import last_customers, settle_orders
from landfall.records import AMOUNT_TYPE, schema
from landfall.sinks.tables import read_batches, split_storable, write_batch
from landfall.streaming.pipeline import BATCH_ID, CustomerOrderJob

ONCE_SCHEMA = schema(
    "order_id int, customer_id int, customer_name string, city string, amount decimal(18,2), file_path string, "
    "line_no bigint, emitted_at timestamp, waited boolean"
)
KNOWN_COLUMNS = schema("key int, stamp timestamp, file_path string, line_no bigint, name string, city string")
WAITING_COLUMNS = schema("key int, stamp timestamp, order_id int, amount decimal(18,2), file_path string, line_no bigint")


class EveryOrderJob(CustomerOrderJob):
    """Writes each order once, as soon as a customer of its key is known.

    State is two logs that only grow: ``known`` (each micro-batch's last customer per key) and ``waiting``
    (orders that found no customer in their own micro-batch). An order in ``waiting`` still waits if its key is
    not in ``known``, so nothing is rewritten or deleted, and a replayed micro-batch reads only what was
    there before it.
    """

    def _before(self, name: str, columns: StructType, batch_id: int) -> DataFrame:
        stored = read_batches(self.spark, self._dir(name), StructType([*columns.fields, BATCH_ID]))
        return stored.filter(F.col("batch_id") < batch_id).drop("batch_id")

    def _join(self, customers: DataFrame, orders: DataFrame, batch_id: int) -> None:
        arr = materialized(arrivals(customers, orders))
        known = self._before("known", KNOWN_COLUMNS, batch_id).select("key", "stamp", "file_path", "line_no", F.struct("name", "city").alias("c"))
        waiting = self._before("waiting", WAITING_COLUMNS, batch_id).select("key", "stamp", F.struct("order_id", "amount", "file_path", "line_no").alias("o"))
        settled = materialized(settle_orders(arr, last_customers(known), waiting))
        rows = settled.filter(F.col("c").isNotNull()).select(
            "o.order_id", F.col("key").alias("customer_id"), F.col("c.name").alias("customer_name"), "c.city",
            F.col("o.amount").cast(AMOUNT_TYPE).alias("amount"), "o.file_path", "o.line_no", "emitted_at", "waited")
        write_batch(split_storable(rows)[0], self._dir("emitted"), batch_id)
        self.target.publish(rows, self.query_name, batch_id)
        write_batch(settled.filter(F.col("c").isNull()).select("key", "stamp", "o.*"), self._dir("waiting"), batch_id)
        latest = last_customers(arr.filter(F.col("side") == CUSTOMER_SIDE))
        write_batch(latest.select("key", "stamp", "file_path", "line_no", "c.*"), self._dir("known"), batch_id)

    def emitted(self) -> DataFrame:
        """Every order line written so far, but for those that the target can't hold."""
        return read_batches(self.spark, self._dir("emitted"), ONCE_SCHEMA)
