"""Idempotent table writes for micro-batches and publishes.

Each output of a micro-batch goes to its own folder, ``<table>/batch_id=<n>/``,
written with overwrite. A micro-batch that is replayed after a failure writes the
same rows to the same folder, so the table holds every batch exactly once. A
ledger entry marks a batch as published after its rows are in place; a batch
already in the ledger is skipped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from landfall.functions.text import utf16_units
from landfall.operators.scan import number_runs
from landfall.operators.sizing import in_parts
from landfall.records import TARGET_COLUMNS, TARGET_SCHEMA, TARGET_TEXT_UNITS


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def write_batch(df: DataFrame, table_dir: str, batch_id: int | str, rows_per_write: int = 0) -> None:
    """Write one micro-batch's rows of a table, replacing an earlier attempt.

    ``rows_per_write`` bounds the rows of each file (0: no bound).
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_write).parquet(os.path.join(table_dir, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All committed batches of a table (empty when none was written)."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())


def batch_ids(spark: SparkSession, folder: str, prefix: str = "batch_id=") -> list[int]:
    """Numbers of the micro-batches that have an entry in ``folder``, in ascending order."""
    if not path_exists(spark, folder):
        return []
    fs, p = _jvm_fs(spark, folder)
    names = [entry.getPath().getName().removeprefix(prefix) for entry in fs.listStatus(p)]
    return sorted(int(n) for n in names if n.isdigit())


class Ledger:
    """Published (query id, batch id) pairs, one marker file each, in a shared folder."""

    def __init__(self, spark: SparkSession, ledger_dir: str):
        self.spark = spark
        self.dir = ledger_dir

    def _marker(self, query_id: str, batch_id: int) -> str:
        return os.path.join(self.dir, f"query_id={query_id}", f"batch_id={batch_id}")

    def contains(self, query_id: str, batch_id: int) -> bool:
        return path_exists(self.spark, os.path.join(self._marker(query_id, batch_id), "_SUCCESS"))

    def tags(self) -> DataFrame:
        """``batch_id`` folder names of all published batches, one small row each."""
        if not path_exists(self.spark, self.dir):
            return self.spark.createDataFrame([], "tag string")
        entries = self.spark.read.schema("query_id string, batch_id long").option("recursiveFileLookup", "true").parquet(self.dir)
        return entries.select(F.concat_ws("-", "query_id", "batch_id").alias("tag"))

    def record(self, query_id: str, batch_id: int) -> None:
        self.spark.createDataFrame([(query_id, batch_id)], "query_id string, batch_id long").write.mode(
            "overwrite"
        ).parquet(self._marker(query_id, batch_id))


def _too_long() -> Column:
    return (utf16_units("customer_name") > TARGET_TEXT_UNITS) | (utf16_units("city") > TARGET_TEXT_UNITS)


def split_storable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows the target can hold, and those it cannot (text over 255 UTF-16 units)."""
    return rows.filter(~_too_long()), rows.filter(_too_long())


def deal_into_writes(rows: DataFrame, size: int, interval_ms: int) -> tuple[DataFrame, DataFrame]:
    """Rows the target can hold, dealt into writes, and those it cannot hold.

    The first have ``interval_ms``, the start of the interval that holds their ``emitted_at``, and
    ``write_no``, the write within it: each write but an interval's last has ``size`` rows. All rows are stored
    once, so that ``rows`` is computed once for both.
    """
    start = F.floor(F.unix_micros("emitted_at") / F.lit(1000 * interval_ms)) * interval_ms
    timed = rows.select(*TARGET_COLUMNS, F.when(~_too_long(), start).alias("interval_ms")).sortWithinPartitions("interval_ms")
    numbered = number_runs(timed, "interval_ms").withColumn("write_no", F.ceil(F.col("number") / size)).drop("number")
    storable = F.col("interval_ms").isNotNull()
    return numbered.filter(storable), numbered.filter(~storable)


class TargetTable:
    """The relational target kept as Parquet files: a base and the batches published since.

    ``publish`` is replay-safe: rows of a batch go to the batch's own folder and a
    ledger entry is written after them; a batch found in the ledger is skipped, and
    a batch interrupted before its ledger entry is rewritten in full.

    ``rewrite`` replaces the contents. The new base is written beside the old one, together with the
    names of the batches it holds, and appears by one rename. Until then, readers get the old contents;
    a batch published meanwhile stays in both.
    """

    def __init__(self, spark: SparkSession, root: str, prior: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.prior = prior
        self.ledger = Ledger(spark, os.path.join(root, "_ledger"))
        self.rows_dir = os.path.join(root, "rows")
        self.timed_dir = os.path.join(root, "timed_rows")  # batches written by interval, a folder each
        self.quarantine_dir = os.path.join(root, "quarantine")
        self.bases_dir = os.path.join(root, "bases")

    def publish(self, rows: DataFrame, query_id: str, batch_id: int, rows_per_write: int = 0, interval_ms: int = 0) -> bool:
        """Append a batch of joined rows once; returns False when already published.

        Each write is a file of at most ``rows_per_write`` rows. With ``interval_ms``, rows are written as soon as
        that many have gathered by their ``emitted_at``, and the rest when their interval ends.
        """
        if self.contains(query_id, batch_id):
            return False
        tag = f"{query_id}-{batch_id}"
        good, oversize = deal_into_writes(rows, rows_per_write, interval_ms) if interval_ms else split_storable(rows)
        if interval_ms:
            # Only an interval's last write can be short. Sorted last, it leaves the other files full.
            write = ["interval_ms", "write_no"]
            good = in_parts(good.repartition(*write), good.count(), *write).sortWithinPartitions(*write)
            (good.select(*TARGET_COLUMNS, "interval_ms").write.mode("overwrite").option("maxRecordsPerFile", rows_per_write)
             .partitionBy("interval_ms").parquet(os.path.join(self.timed_dir, f"batch_id={tag}")))
        else:
            write_batch(good.select(*TARGET_COLUMNS), self.rows_dir, tag, rows_per_write)
        write_batch(oversize.select(*TARGET_COLUMNS), self.quarantine_dir, tag)
        self.ledger.record(query_id, batch_id)
        return True

    def contains(self, query_id: str, batch_id: int) -> bool:
        """Whether a batch was published, or a rewrite of that name done."""
        if self.ledger.contains(query_id, batch_id):
            return True
        if not self._version():
            return False
        return not self._held().filter(F.col("tag") == f"{query_id}-{batch_id}").isEmpty()

    def rewrite(self, change: Callable[[DataFrame], DataFrame], query_id: str, batch_id: int) -> bool:
        """Replace the table by ``change`` of its contents, once; returns False when already done."""
        if self.contains(query_id, batch_id):
            return False
        fs, draft = _jvm_fs(self.spark, os.path.join(self.root, f"_draft-{uuid.uuid4().hex}"))
        own = self.spark.createDataFrame([(f"{query_id}-{batch_id}",)], "tag string")
        # First the names, then their rows: a batch published from here on stays out of both.
        self.ledger.tags().unionByName(self._held()).unionByName(own).distinct().write.parquet(f"{draft}/held")
        held = self.spark.read.schema("tag string").parquet(f"{draft}/held")
        change(self.contents(held)).select(*TARGET_COLUMNS).write.parquet(f"{draft}/rows")
        base = _jvm_fs(self.spark, os.path.join(self.bases_dir, f"v={self._version() + 1}"))[1]
        fs.mkdirs(base.getParent())
        if fs.exists(base) or not fs.rename(draft, base):
            raise RuntimeError(f"{base} was written by another rewrite")
        return True

    def contents(self, batches: DataFrame | None = None) -> DataFrame:
        """The table as it stands: its base plus every batch published since, or of these only ``batches`` (tag)."""
        version = self._version()
        tags = self.ledger.tags().join(self._held(), "tag", "left_anti")
        tags = tags if batches is None else tags.join(batches, "tag", "left_semi")
        published = self._published(self.rows_dir, tags).unionByName(self._published(self.timed_dir, tags))
        if version:
            return self.spark.read.schema(TARGET_SCHEMA).parquet(os.path.join(self.bases_dir, f"v={version}", "rows")).unionByName(published)
        if self.prior is None:
            return published
        return self.prior.select(*TARGET_COLUMNS).unionByName(published)

    def writes(self) -> DataFrame:
        """Every write of batches with intervals: interval_start, batch_no within it, and rows."""
        stored = StructType([*TARGET_SCHEMA.fields, StructField("batch_id", StringType()), StructField("interval_ms", LongType())])
        if not path_exists(self.spark, self.timed_dir):
            return self.spark.createDataFrame([], "interval_start timestamp, batch_no long, rows long")
        published = self.spark.read.schema(stored).parquet(self.timed_dir).select("batch_id", "interval_ms", F.col("_metadata.file_path").alias("file")).join(
            self.ledger.tags(), F.col("batch_id") == F.col("tag"), "left_semi")
        files = published.groupBy("interval_ms", "file").agg(F.count(F.lit(1)).alias("rows"))
        order = Window.partitionBy("interval_ms").orderBy(F.desc("rows"), "file")
        return files.select(F.timestamp_millis("interval_ms").alias("interval_start"), F.row_number().over(order).cast("long").alias("batch_no"), "rows")

    def quarantined(self) -> DataFrame:
        return self._published(self.quarantine_dir, self.ledger.tags())

    def _version(self) -> int:
        return max(batch_ids(self.spark, self.bases_dir, prefix="v="), default=0)

    def _held(self) -> DataFrame:
        """Batches whose rows are in the base."""
        version = self._version()
        if not version:
            return self.spark.createDataFrame([], "tag string")
        return self.spark.read.schema("tag string").parquet(os.path.join(self.bases_dir, f"v={version}", "held"))

    def _published(self, table_dir: str, tags: DataFrame) -> DataFrame:
        """Rows of batches in the ledger; a folder without an entry was never committed."""
        tagged = StructType([*TARGET_SCHEMA.fields, StructField("batch_id", StringType())])
        rows = read_batches(self.spark, table_dir, tagged)
        return rows.join(tags, F.col("batch_id") == F.col("tag"), "left_semi").select(*TARGET_COLUMNS)
