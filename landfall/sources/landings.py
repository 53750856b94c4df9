"""Which landed files the ingestion reads, and the lines it counts.

A landing is read when its file name is visible (does not start with '_' or '.')
and it is the first landing of its path. Lines of hidden files and of later
landings of the same path are never counted, parsed or joined. This mirrors what a
file-stream source does natively: it lists visible names and reads each path once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.functions.text import is_visible_path
from landfall.operators.sizing import broadcast_if_small
from landfall.records import CUSTOMER, ORDER, RecordType


def discover_input_files(file_drops: DataFrame) -> DataFrame:
    """Status of every landing in the landing log: 'read', 'hidden' or 'relanded'.

    The landing log has one row per landing, so the window over a path holds one
    row per landing of that path, never its lines.
    """
    first = F.min("landed_at").over(Window.partitionBy("file_path"))
    return file_drops.select(
        "drop_id",
        "feed",
        "file_path",
        "landed_at",
        F.when(~is_visible_path("file_path"), F.lit("hidden"))
        .when(F.col("landed_at") == first, F.lit("read"))
        .otherwise(F.lit("relanded"))
        .alias("status"),
    )


def first_landings(lines: DataFrame) -> DataFrame:
    """(file_path, landed_at) of the first landing of each visible path.

    A partial aggregation: each task reduces its lines to one row per path before
    the shuffle, so a huge file costs no more than a small one here.
    """
    paths = lines.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    # A generator, below which Spark does not push the test: names are tested per path, not per line.
    visible = F.when(is_visible_path("file_path"), F.array(F.struct("file_path", "landed_at")))
    return paths.select(F.inline(visible))


def counted_lines(lines: DataFrame) -> DataFrame:
    """Lines of a lines table that ingestion counts: visible files, first landing.

    The first-landing table has one row per path. It is broadcast after its size
    is measured, so the lines themselves are never shuffled to apply it.
    """
    firsts = broadcast_if_small(first_landings(lines))
    return lines.join(firsts, ["file_path", "landed_at"], "left_semi")


def feed_lines(lines: DataFrame, record_type: RecordType) -> DataFrame:
    """Counted lines of one feed, tagged with the feed and record type."""
    return counted_lines(lines).select(
        F.lit(record_type.feed).alias("feed"),
        F.lit(record_type.name).alias("record_type"),
        "file_path",
        "line_no",
        "landed_at",
        "value",
    )


def both_feeds(customer_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Counted lines of both feeds in one DataFrame, tagged by feed."""
    return feed_lines(customer_lines, CUSTOMER).unionByName(feed_lines(order_lines, ORDER))
