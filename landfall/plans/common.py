"""Shared inputs of the jobs: counted lines, their classification, good records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import ingest
from landfall.records import CUSTOMER, ORDER, RecordType
from landfall.sources.landings import both_feeds, feed_lines
from landfall.sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def tagged_lines(spark: SparkSession, tables_dir: str, *types: RecordType) -> DataFrame:
    """Counted lines of the given record types (both when none is given)."""
    t = tables(spark, tables_dir)
    if not types or set(types) == {CUSTOMER, ORDER}:
        return both_feeds(t[CUSTOMER.lines_table], t[ORDER.lines_table])
    (rt,) = types
    return feed_lines(t[rt.lines_table], rt)


def classified(spark: SparkSession, tables_dir: str, *types: RecordType) -> DataFrame:
    """Classification of counted lines, staging columns included."""
    return ingest.classify(tagged_lines(spark, tables_dir, *types))


def good_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.customers(classified(spark, tables_dir, CUSTOMER))


def good_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.orders(classified(spark, tables_dir, ORDER))
