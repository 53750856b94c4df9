"""Export files of any size, read by many tasks at once with whole-file line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.scan import number_runs
from landfall.records import RecordType


def export_lines(spark: SparkSession, path: str, record_type: RecordType) -> DataFrame:
    """Tagged lines of the files under ``path``, each numbered from 1 through its whole file.

    Spark divides a large file into blocks of ``spark.sql.files.maxPartitionBytes``. Lines are counted
    per block, and a block's lines follow those of the blocks before it, so no task holds a file. Spark's
    line reader drops a byte-order mark at the start of a file.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), "value")
    return number_runs(lines, "file_path", "block").select(
        F.lit(record_type.feed).alias("feed"),
        F.lit(record_type.name).alias("record_type"),
        "file_path",
        F.col("number").alias("line_no"),
        F.current_timestamp().alias("landed_at"),
        "value",
    )
