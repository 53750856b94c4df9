"""Small builders shared by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def tagged(spark, record_type, values, file_path="/in/a.csv", landed_at=T0):
    """Tagged lines of one file, numbered from 1."""
    feed = "customers" if record_type == "customer" else "orders"
    rows = [(feed, record_type, file_path, i + 1, landed_at, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows,
        "feed string, record_type string, file_path string, line_no bigint, "
        "landed_at timestamp, value string",
    )


def minutes(m):
    return T0 + timedelta(minutes=m)


def lines_table(spark, rows):
    """A lines table from (file_path, line_no, value, landed_at) tuples."""
    return spark.createDataFrame(
        rows, "file_path string, line_no bigint, value string, landed_at timestamp"
    )


def one_column(df, name):
    return [r[name] for r in df.orderBy("line_no").select(name, "line_no").collect()]


__all__ = ["tagged", "minutes", "lines_table", "one_column", "F", "T0"]
