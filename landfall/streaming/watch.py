"""Watching both landing folders with one query, and what became of every landing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.sources.folder import LandingFolder, landed_by
from landfall.sources.landings import discover_input_files
from landfall.streaming.pipeline import CustomerOrderJob, start

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def watched_lines(spark: SparkSession, folders: Sequence[LandingFolder], landing_log: DataFrame | None = None) -> DataFrame:
    """New lines of all ``folders`` as one stream.

    A landing log (file_path, landed_at) gives each file its own landing time, so that a backlog joins
    as it would have on arrival. Without one, files land when their micro-batch finds them.
    """
    lines = reduce(DataFrame.unionByName, (f.lines(spark) for f in folders))
    return lines if landing_log is None else landed_by(lines, landing_log)


def process_landed(job: CustomerOrderJob, checkpoint: str, landing_log: DataFrame | None = None) -> None:
    """Process everything that lies in the job's folders, archive it, and stop.

    Running this again goes on where the last run ended, however it ended.
    """
    with _files_listed_together(job.spark):
        query = start(job, watched_lines(job.spark, job.folders, landing_log), checkpoint, {"availableNow": True})
        # However long the backlog takes: stopping early would leave rows out.
        query.awaitTermination()
    job.archive_committed()


@contextmanager
def _files_listed_together(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, a task lists many of a micro-batch's files. By default, Spark starts a task for each of them."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def landing_report(job: CustomerOrderJob, file_drops: DataFrame) -> DataFrame:
    """What became of every landing of a landing log: its status, whether it was archived, its
    lines by outcome, and the target rows that its records added. Landings not read have zeros.
    """
    read = F.col("status") == "read"
    counted = job.files().select(
        "file_path", F.col("rows_skipped_header").alias("headers"), F.col("rows_skipped_parse").alias("rejected"),
        F.col("rows_parsed_ok").alias("ok"), "rows_written")
    archived = job.archived_files().select("file_path", F.lit(True).alias("archived"))
    amounts = [F.when(read, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in counted.columns[1:]]
    return discover_input_files(file_drops).join(counted, "file_path", "left").join(archived, "file_path", "left").select(
        "drop_id", "feed", "file_path", "landed_at", "status", (read & F.coalesce("archived", F.lit(False))).alias("archived"), *amounts)


def plan_batches(lines: DataFrame, max_lines: int) -> list[datetime]:
    """First landing times of backfill batches of at most ``max_lines`` of ``lines``, in order.

    A landing time is never split; one with more lines is a batch of its own. The driver reads one
    count per landing time.
    """
    starts, held = [], 0
    for r in lines.groupBy("landed_at").count().orderBy("landed_at").toLocalIterator():
        if not starts or held + r["count"] > max_lines:
            starts.append(r["landed_at"])
            held = 0
        held += r["count"]
    return starts


def batch_log(job: CustomerOrderJob) -> DataFrame:
    """What each micro-batch read, counted and wrote. Batches without lines are left out."""
    totals = {"lines": "lines", "headers": "rows_skipped_header", "rejected": "rows_skipped_parse", "ok": "rows_parsed_ok", "rows_written": "rows_written"}
    batches = job.files().groupBy("batch_id").agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        *[F.sum(column).alias(name) for name, column in totals.items()])
    number = F.row_number().over(Window.orderBy("batch_id"))  # one row per batch
    return batches.select(number.alias("batch_no"), "first_landed_at", "last_landed_at", *totals)
