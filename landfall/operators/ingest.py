"""Tolerant ingestion of CSV lines: blank and header removal, field staging,
typed conversion, statuses, rejects and strict ingestion.

Every line gets exactly one status, first that applies:

* ``blank``           empty or all whitespace; counted nowhere
* ``header``          a header line of its feed, wherever it stands in a file
* ``too_few_fields``  fewer than three CSV fields
* ``bad_value``       a conversion of the record type fails
* ``ok``              a typed record

Valid records, rejects and counters are all views of this one classification,
which is a projection: it runs map-side, without a shuffle, and works the same on
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import ascii_digits, parse_ascii_amount, parse_ascii_int32
from landfall.functions.text import clean_line, is_blank, is_header, split_fields
from landfall.records import AMOUNT_TYPE, CUSTOMER, ORDER

REJECT_STATUSES = ("too_few_fields", "bad_value")
STATUSES = ("blank", "header", "too_few_fields", "bad_value", "ok")

LINE_KEY = ["record_type", "file_path", "line_no", "landed_at"]


def _header_token(record_type: Column) -> Column:
    return F.when(record_type == CUSTOMER.name, F.lit(CUSTOMER.header_token)).otherwise(
        F.lit(ORDER.header_token)
    )


def stage(tagged: DataFrame) -> DataFrame:
    """Add blank flag, cleaned text, fields and field count to tagged lines.

    ``tagged`` has feed, record_type, file_path, line_no, landed_at and value.
    """
    cleaned = tagged.select("*", is_blank("value").alias("blank"), clean_line("value").alias("clean"))
    split = cleaned.select("*", split_fields("clean").alias("fields"))
    return split.select("*", F.size("fields").alias("n_fields"))


_TYPED = ["status", "key_id", "order_id", "name", "city", "amount"]


def classify(tagged: DataFrame) -> DataFrame:
    """Status and typed values of every tagged line (see the module docstring).

    Keeps the staging columns so that later steps (profiles, rejects, duplicates)
    reuse the single split of each line.

    The result leaves a generator (``inline`` of a one-element array): filters on
    the status, such as "good customers only", then stay above it instead of being
    pushed into the scan with the whole classification inlined into the filter,
    which would evaluate the CSV split and conversions twice per line.
    """
    staged = stage(tagged)
    rt = F.col("record_type")
    f0, f1, f2 = (F.get("fields", i) for i in range(3))
    is_customer = rt == CUSTOMER.name
    # Fields with ASCII digits, materialized once so each parse reads a column.
    digits = staged.select(
        "*",
        ascii_digits(f0).alias("_a0"),
        F.when(~is_customer, ascii_digits(f1)).alias("_a1"),
        F.when(~is_customer, ascii_digits(f2)).alias("_a2"),
    )
    typed = digits.select(
        "*",
        parse_ascii_int32(F.col("_a0")).alias("_id0"),
        parse_ascii_int32(F.col("_a1")).alias("_id1"),
        parse_ascii_amount(F.col("_a2")).alias("_amount"),
    )
    converted = F.when(is_customer, F.col("_id0").isNotNull()).otherwise(
        F.col("_id0").isNotNull() & F.col("_id1").isNotNull() & F.col("_amount").isNotNull()
    )
    # A header's first field is no number, so only lines that are not good are compared with headers.
    status = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(converted & (F.col("n_fields") >= 3), F.lit("ok"))
        .when(is_header("clean", "fields", _header_token(rt)), F.lit("header"))
        .when(F.col("n_fields") < 3, F.lit("too_few_fields"))
        .otherwise(F.lit("bad_value"))
    )
    with_status = typed.select("*", status.alias("status"))
    ok = F.col("status") == "ok"
    values = [
        F.col("status"),
        F.when(ok, F.when(is_customer, F.col("_id0")).otherwise(F.col("_id1"))).alias("key_id"),
        F.when(ok & ~is_customer, F.col("_id0")).alias("order_id"),
        F.when(ok & is_customer, f1).alias("name"),
        F.when(ok & is_customer, f2).alias("city"),
        F.when(ok & ~is_customer, F.col("_amount")).cast(AMOUNT_TYPE).alias("amount"),
    ]
    keep = [c for c in tagged.columns] + ["blank", "clean", "fields", "n_fields"]
    return with_status.select(*keep, F.inline(F.array(F.struct(*values))))


def classified_lines(classified: DataFrame) -> DataFrame:
    """The public columns of a classification."""
    return classified.select(
        "record_type",
        "file_path",
        "line_no",
        "landed_at",
        "status",
        "key_id",
        "order_id",
        "name",
        "city",
        "amount",
    )


def non_blank(tagged: DataFrame) -> DataFrame:
    """Tagged lines that are not blank, value unchanged."""
    return tagged.filter(~is_blank("value"))


def non_header(classified: DataFrame) -> DataFrame:
    """Classified lines that are neither blank nor headers."""
    return classified.filter(~F.col("status").isin("blank", "header"))


def customers(classified: DataFrame) -> DataFrame:
    """Typed customer records: id, name, city and where the line came from."""
    return classified.filter(
        (F.col("record_type") == CUSTOMER.name) & (F.col("status") == "ok")
    ).select(
        F.col("key_id").alias("id"),
        "name",
        "city",
        "file_path",
        "line_no",
        "landed_at",
    )


def orders(classified: DataFrame) -> DataFrame:
    """Typed order records with two-place decimal amounts."""
    return classified.filter(
        (F.col("record_type") == ORDER.name) & (F.col("status") == "ok")
    ).select(
        "order_id",
        F.col("key_id").alias("customer_id"),
        "amount",
        "file_path",
        "line_no",
        "landed_at",
    )


def rejects(classified: DataFrame) -> DataFrame:
    """Malformed lines with their record type, raw text and cause."""
    return classified.filter(F.col("status").isin(*REJECT_STATUSES)).select(
        "record_type",
        "file_path",
        "line_no",
        F.col("value").alias("line"),
        F.col("status").alias("reason"),
    )


def strict(classified: DataFrame) -> DataFrame:
    """Non-blank, non-header lines, failing the job on the first malformed one.

    The check is a ``raise_error`` inside the filter that keeps the rows, so that
    column pruning cannot drop it and nothing is returned or written on failure.
    The error names the file and line number.
    """
    message = F.concat(
        F.lit("malformed "),
        F.col("record_type"),
        F.lit(" line ("),
        F.col("status"),
        F.lit(") at "),
        F.col("file_path"),
        F.lit(":"),
        F.col("line_no").cast("string"),
    )
    check = F.when(F.col("status") != "ok", F.raise_error(message)).otherwise(F.lit(True))
    return non_header(classified).filter(check.cast("boolean"))


def orders_with_fields(classified: DataFrame) -> DataFrame:
    """Typed order records together with the amount text as split (field 3)."""
    return classified.filter(
        (F.col("record_type") == ORDER.name) & (F.col("status") == "ok")
    ).select(
        "order_id",
        F.col("key_id").alias("customer_id"),
        "amount",
        F.get("fields", 2).alias("amount_text"),
        "file_path",
        "line_no",
        "landed_at",
    )
