"""Tolerant and strict ingestion of any record type, driven by its schema.

A record type is data: a name, a header token (or none) and a positional
StructType. Lines go through the same blank test, cleaning, CSV split and header
test as the customer and order feeds; each schema field is then converted from
its field text: integers as 32- or 64-bit integers with digits of any script,
decimals rounded half away from zero to the field's scale, doubles, booleans and
strings as split. A caller-supplied step (``DataFrame.transform`` style) may turn
each typed line into zero or more records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.numbers import ascii_digits, parse_ascii_amount, parse_ascii_int32
from landfall.functions.text import is_header
from landfall.operators.ingest import stage

_LONG_PATTERN = r"\A[+-]?[0-9]+\z"
_DOUBLE_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def convert(text: Column, data_type: T.DataType) -> Column:
    """Field text as ``data_type``; null when the text is not such a value."""
    if isinstance(data_type, T.StringType):
        return text
    t = ascii_digits(text)
    if isinstance(data_type, T.IntegerType):
        return parse_ascii_int32(t)
    if isinstance(data_type, T.LongType):
        return F.when(t.rlike(_LONG_PATTERN), t.try_cast("long"))
    if isinstance(data_type, T.DecimalType):
        return parse_ascii_amount(t, data_type)
    if isinstance(data_type, T.DoubleType):
        return F.when(t.rlike(_DOUBLE_PATTERN), t.try_cast("double"))
    if isinstance(data_type, T.BooleanType):
        return F.when(F.lower(t).isin("true", "false"), F.lower(t) == "true")
    raise TypeError(f"no conversion from text to {data_type.simpleString()}")


def classify_any(
    tagged: DataFrame, header_token: str | None, schema: T.StructType
) -> DataFrame:
    """Status and typed fields of every tagged line for a positional ``schema``.

    A null or blank header token turns the header test off. Status as for the
    customer and order feeds; typed fields are set on 'ok' lines only.
    """
    staged = stage(tagged)
    converted = staged.select(
        "*",
        *[
            convert(F.get("fields", i), f.dataType).alias(f"_v{i}")
            for i, f in enumerate(schema.fields)
        ],
    )
    bad = F.lit(False)
    for i, f in enumerate(schema.fields):
        bad = bad | (F.col(f"_v{i}").isNull() & F.lit(not isinstance(f.dataType, T.StringType)))
    token = (header_token or "").strip().lower()
    header = is_header("clean", "fields", token) if token else F.lit(False)
    status = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(header, F.lit("header"))
        .when(F.col("n_fields") < len(schema.fields), F.lit("too_few_fields"))
        .when(bad, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    with_status = converted.select("*", status.alias("status"))
    ok = F.col("status") == "ok"
    values = [F.col("status")] + [
        F.when(ok, F.col(f"_v{i}")).alias(f.name) for i, f in enumerate(schema.fields)
    ]
    keep = [c for c in tagged.columns] + ["blank", "clean", "fields", "n_fields"]
    return with_status.select(*keep, F.inline(F.array(F.struct(*values))))


def ingest_tolerant(
    tagged: DataFrame,
    header_token: str | None,
    schema: T.StructType,
    step: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Good records of any type: bad lines are skipped (see ``classify_any``).

    ``step`` receives the good lines with their typed fields and line columns and
    may return zero or more records per line (filter, explode, enrich).
    """
    c = classify_any(tagged, header_token, schema)
    good = c.filter(F.col("status") == "ok").select(
        *schema.fieldNames(), "file_path", "line_no", "landed_at"
    )
    return step(good) if step is not None else good


def ingest_strict(tagged: DataFrame, header_token: str | None, schema: T.StructType) -> DataFrame:
    """One record per non-blank, non-header line; the job fails on the first
    malformed line, naming its file and line number."""
    c = classify_any(tagged, header_token, schema).filter(~F.col("status").isin("blank", "header"))
    message = F.concat(
        F.lit("malformed line ("), F.col("status"), F.lit(") at "), F.col("file_path"),
        F.lit(":"), F.col("line_no").cast("string"),
    )
    check = F.when(F.col("status") != "ok", F.raise_error(message)).otherwise(F.lit(True))
    return c.filter(check.cast("boolean")).select(*schema.fieldNames(), "file_path", "line_no", "landed_at")
