"""Faulty lines that no later line has put right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import parse_int32
from landfall.operators.ingest import REJECT_STATUSES
from landfall.operators.staging import as_table, materialized
from landfall.records import ORDER

# An amount with thousands separators and no quotes, as in ``5,7,1,000.50``, continues in the next field.
AMOUNT_REST = r"\A[0-9.]*[0-9][0-9.]*\z"


def open_faults(classified: DataFrame) -> DataFrame:
    """Rejected lines, and orders whose amount was cut at a comma, that still need a correction.

    A fault is settled by a later good line of the same feed and record id. A line whose id can't be
    read can't be settled.
    """
    cut = (F.col("record_type") == ORDER.name) & (F.col("status") == "ok") & F.coalesce(F.get("fields", F.lit(3)).rlike(AMOUNT_REST), F.lit(False))
    rejected = F.col("status").isin(*REJECT_STATUSES)
    lines = materialized(classified.filter(rejected | (F.col("status") == "ok")).select(
        "record_type", "file_path", "line_no", F.when(rejected | cut, F.col("value")).alias("line"),
        F.when(rejected, F.col("status")).when(cut, F.lit("cut_amount")).alias("reason"),
        parse_int32(F.get("fields", F.lit(0))).alias("record_id"),
        F.struct("landed_at", "file_path", "line_no").alias("arrival")))
    faults = lines.filter(F.col("reason").isNotNull())
    good = lines.filter(F.col("reason").isNull()).groupBy("record_type", "record_id").agg(F.max("arrival").alias("last_good"))
    # Only ids with a fault matter, and lines without an id stay out of the join, where they would meet in one task.
    named = faults.filter(F.col("record_id").isNotNull())
    last = as_table(good.join(named.select("record_type", "record_id").distinct(), ["record_type", "record_id"], "left_semi"))
    unsettled = named.join(last, ["record_type", "record_id"], "left").filter(F.col("last_good").isNull() | (F.col("last_good") < F.col("arrival")))
    columns = ["record_type", "file_path", "line_no", "line", "reason", "record_id"]
    return unsettled.select(*columns).unionByName(faults.filter(F.col("record_id").isNull()).select(*columns))
