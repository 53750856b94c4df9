"""Ingestion jobs over the landed lines tables: discovery, cleaning, staging,
typed records, statuses, rejects, counters and strict ingestion."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import ingest, metrics
from landfall.operators.corrections import open_faults
from landfall.operators.staging import as_table
from landfall.plans.common import classified, tables, tagged_lines
from landfall.records import CUSTOMER, ORDER
from landfall.session import checkpoint_root
from landfall.sinks.line_files import write_line_files
from landfall.sources import landings

_LINE_COLS = ["feed", "file_path", "line_no", "landed_at"]


def discover_input_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landings ingestion reads: visible names, each path at its first landing."""
    return landings.discover_input_files(tables(spark, tables_dir)["file_drops"])


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted lines of both feeds that are not blank, value unchanged."""
    lines = ingest.non_blank(tagged_lines(spark, tables_dir))
    return lines.select(*_LINE_COLS, "value")


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank counted lines of both feeds without header lines."""
    return ingest.non_header(classified(spark, tables_dir)).select(*_LINE_COLS, "value")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted line normalized: one leading BOM removed, control chars trimmed."""
    staged = ingest.stage(tagged_lines(spark, tables_dir))
    return staged.select(*_LINE_COLS, "clean")


def stage_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank counted lines split into trimmed CSV fields and their count."""
    staged = ingest.stage(ingest.non_blank(tagged_lines(spark, tables_dir)))
    return staged.select(*_LINE_COLS, "fields", "n_fields")


def ingest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer records from the counted customer lines."""
    return ingest.customers(classified(spark, tables_dir, CUSTOMER))


def ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order records with two-place amounts from the counted order lines."""
    return ingest.orders(classified(spark, tables_dir, ORDER))


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status per counted line of either feed, typed values on good lines."""
    return ingest.classified_lines(classified(spark, tables_dir))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed counted lines with record type, raw text and cause."""
    return ingest.rejects(classified(spark, tables_dir))


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header, malformed and good line counts per record type."""
    return metrics.ingest_counters(classified(spark, tables_dir))


def strict_feed_ingest(
    spark: SparkSession, tables_dir: str, feed: str = CUSTOMER.feed
) -> DataFrame:
    """Strict ingestion of one feed: fails naming the first malformed line found."""
    rt = CUSTOMER if feed == CUSTOMER.feed else ORDER
    checked = ingest.strict(classified(spark, tables_dir, rt))
    if rt is CUSTOMER:
        return ingest.customers(checked)
    return ingest.orders(checked)


def strict_order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict ingestion of the order feed."""
    return strict_feed_ingest(spark, tables_dir, ORDER.feed)


def field_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and files per record type and field count, headers and blanks left out."""
    return metrics.field_count_profile(ingest.non_header(classified(spark, tables_dir)))


def metrics_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counted file: its lines by status."""
    return metrics.per_file(classified(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines by record type, cause, failing field and landing day."""
    return metrics.reject_summary(classified(spark, tables_dir))


def correction_requests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Faulty lines that no later line has put right, also written to ``folder`` as one file per
    source file, for its sender to correct. By default the folder is a new one in the session's shared folder."""
    requests = as_table(open_faults(classified(spark, tables_dir)))
    write_line_files(requests, folder or os.path.join(checkpoint_root(spark), f"corrections-{uuid.uuid4().hex}"))
    return requests


def repeated_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical good lines (cleaned text) occurring more than once per feed."""
    c = classified(spark, tables_dir).filter(F.col("status") == "ok")
    return metrics.repeated_lines(c)


def windowed_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record type and ten-minute landing window: lines, headers, rejects, good."""
    return metrics.windowed_counts(classified(spark, tables_dir))
