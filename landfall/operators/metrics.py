"""Ingestion counters and data-quality profiles over classified lines.

All are grouped aggregations with partial (map-side) aggregation, so a hot file,
key or line text is reduced in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import parse_amount, parse_int32
from landfall.functions.time import utc_day
from landfall.records import CUSTOMER, RECORD_TYPES


def _count_status(*statuses: str) -> Column:
    return F.count_if(F.col("status").isin(*statuses)).cast("long")


def ingest_counters(classified: DataFrame) -> DataFrame:
    """rows_skipped_header, rows_skipped_parse and rows_parsed_ok per record type.

    Blank lines are counted nowhere. Both record types are present, with zeros
    when a feed had no lines; the two-row list of record types is broadcast.
    """
    counts = classified.groupBy("record_type").agg(
        _count_status("header").alias("rows_skipped_header"),
        _count_status("too_few_fields", "bad_value").alias("rows_skipped_parse"),
        _count_status("ok").alias("rows_parsed_ok"),
    )
    spark = classified.sparkSession
    types = spark.createDataFrame([(rt.name,) for rt in RECORD_TYPES], "record_type string")
    zero = F.lit(0).cast("long")
    return F.broadcast(types).join(counts, "record_type", "left").select(
        "record_type",
        F.coalesce("rows_skipped_header", zero).alias("rows_skipped_header"),
        F.coalesce("rows_skipped_parse", zero).alias("rows_skipped_parse"),
        F.coalesce("rows_parsed_ok", zero).alias("rows_parsed_ok"),
    )


def field_count_profile(lines: DataFrame) -> DataFrame:
    """Lines and distinct files per record type and field count."""
    return lines.groupBy("record_type", F.col("n_fields").cast("int").alias("n_fields")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_path").alias("files"),
    )


def per_file(classified: DataFrame) -> DataFrame:
    """Counted lines of each file by status; the five counts add up to ``lines``."""
    return classified.groupBy("record_type", "file_path", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_status("blank").alias("blank"),
        _count_status("header").alias("header"),
        _count_status("too_few_fields").alias("too_few_fields"),
        _count_status("bad_value").alias("bad_value"),
        _count_status("ok").alias("ok"),
    )


def failing_field(classified: DataFrame) -> Column:
    """Name of the first field whose conversion fails, for 'bad_value' lines."""
    f0, f1, f2 = (F.get("fields", i) for i in range(3))
    is_customer = F.col("record_type") == CUSTOMER.name
    order_field = (
        F.when(parse_int32(f0).isNull(), F.lit("order_id"))
        .when(parse_int32(f1).isNull(), F.lit("customer_id"))
        .when(parse_amount(f2).isNull(), F.lit("amount"))
    )
    return F.when(
        F.col("status") == "bad_value",
        F.when(is_customer, F.lit("id")).otherwise(order_field),
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """Rejected lines per record type, cause, failing field and UTC landing day."""
    rejected = classified.filter(F.col("status").isin("too_few_fields", "bad_value"))
    return rejected.groupBy(
        "record_type",
        F.col("status").alias("reason"),
        failing_field(rejected).alias("field"),
        utc_day("landed_at").alias("day"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def repeated_lines(ok_lines: DataFrame) -> DataFrame:
    """Cleaned texts of good lines that occur at least twice in a feed."""
    return (
        ok_lines.groupBy("record_type", "clean")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("file_path").alias("files"))
        .filter(F.col("lines") >= 2)
    )


def windowed_counts(classified: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Per record type and tumbling landing-time window (aligned to 00:00 UTC):
    non-blank lines, headers, rejects and good lines."""
    lines = classified.filter(F.col("status") != "blank")
    win = F.window("landed_at", width)
    return (
        lines.groupBy("record_type", win.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _count_status("header").alias("headers"),
            _count_status("too_few_fields", "bad_value").alias("rejected"),
            _count_status("ok").alias("ok"),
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

