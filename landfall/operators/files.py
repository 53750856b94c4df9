"""Reports on the landing log: re-landings, late deliveries and delivery rhythm.

The landing log has one row per landing, so these windows and groups hold one
row per file, never a file's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.functions.time import whole_seconds_between


def relanded_files(file_drops: DataFrame) -> DataFrame:
    """Paths that landed more than once, and whether every copy had the same mtime."""
    return (
        file_drops.groupBy("file_path")
        .agg(
            F.any_value("feed").alias("feed"),
            F.count(F.lit(1)).alias("landings"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            (F.countDistinct("modified_at") == 1).alias("same_modified"),
        )
        .filter(F.col("landings") >= 2)
        .select("feed", "file_path", "landings", "first_landed_at", "last_landed_at", "same_modified")
    )


def late_files(file_drops: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Landings whose file was modified at least ``lag_seconds`` before it landed."""
    lag = whole_seconds_between(F.col("modified_at"), F.col("landed_at"))
    lag_micros = F.unix_micros("landed_at") - F.unix_micros("modified_at")
    return file_drops.filter(lag_micros >= F.lit(lag_seconds * 1_000_000)).select(
        "drop_id", "feed", "file_path", "modified_at", "landed_at", lag.alias("lag_seconds")
    )


def feed_gaps(read_landings: DataFrame) -> DataFrame:
    """Seconds between consecutive read landings of each feed.

    Landings are put in order day by day. The first of a day follows the last of the latest day before
    it, for which one row per feed and day is enough.
    """
    day = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000))
    landings = read_landings.select("feed", "file_path", "landed_at", day.alias("_day"))
    days = landings.groupBy("feed", "_day").agg(F.max("landed_at").alias("_last"))
    days = days.select("feed", "_day", F.lag("_last").over(Window.partitionBy("feed").orderBy("_day")).alias("_before"))
    within = F.lag("landed_at").over(Window.partitionBy("feed", "_day").orderBy("landed_at", "file_path"))
    prev = F.coalesce("_prev", "_before")
    return landings.withColumn("_prev", within).join(days, ["feed", "_day"]).filter(prev.isNotNull()).select(
        "feed", "file_path", "landed_at", whole_seconds_between(prev, F.col("landed_at")).alias("gap_seconds"))
