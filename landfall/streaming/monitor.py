"""Streaming monitor of the feeds: line counts per record type and tumbling
landing-time window.

The landing time is the event time. A watermark lets Spark drop the state of
windows that can no longer change, so state holds only recent windows. Each
micro-batch writes the windows it updated to its own folder; the monitor table is
the newest update of every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import ingest
from landfall.records import schema
from landfall.sinks.tables import read_batches, write_batch

WINDOW_SCHEMA = schema(
    "record_type string, window_start timestamp, window_end timestamp, lines bigint, "
    "headers bigint, rejected bigint, ok bigint, batch_id bigint"
)


def windowed_counts_stream(
    lines: DataFrame, width: str = "10 minutes", delay: str = "1 hour"
) -> DataFrame:
    """Streaming aggregate of non-blank lines per record type and window."""
    classified = ingest.classify(lines).filter(F.col("status") != "blank")
    win = F.window("landed_at", width)
    return (
        classified.withWatermark("landed_at", delay)
        .groupBy("record_type", win.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == "header").cast("long").alias("headers"),
            F.count_if(F.col("status").isin(*ingest.REJECT_STATUSES)).cast("long").alias("rejected"),
            F.count_if(F.col("status") == "ok").cast("long").alias("ok"),
        )
        .select(
            "record_type",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "lines",
            "headers",
            "rejected",
            "ok",
        )
    )


class WindowMonitor:
    """Writes updated windows per micro-batch under ``root`` and reads the table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def process_batch(self, updated: DataFrame, batch_id: int) -> None:
        write_batch(updated.withColumn("batch_id", F.lit(batch_id).cast("long")), self.root, batch_id)

    def table(self) -> DataFrame:
        """The newest count of every window over all batches."""
        rows = read_batches(self.spark, self.root, WINDOW_SCHEMA)
        values = [c for c in WINDOW_SCHEMA.fieldNames() if c not in ("record_type", "window_start")]
        latest = rows.groupBy("record_type", "window_start").agg(
            F.max_by(F.struct(*values), "batch_id").alias("v")
        )
        return latest.select(
            "record_type", "window_start", "v.window_end", "v.lines", "v.headers", "v.rejected", "v.ok"
        )


def start_monitor(monitor: WindowMonitor, lines: DataFrame, checkpoint_dir: str):
    """Start the monitor query in update mode."""
    return (
        windowed_counts_stream(lines)
        .writeStream.outputMode("update")
        .foreachBatch(monitor.process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime="1 second")
        .start()
    )

