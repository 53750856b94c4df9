"""Odd lines, late files, crashes and half-written batches: nothing is lost or read twice."""

import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import tagged
from landfall.functions.numbers import amount_loses_precision, parse_amount
from landfall.functions.text import split_fields
from landfall.operators.records_any import convert
from landfall.records import TARGET_COLUMNS, TARGET_SCHEMA
from landfall.sinks.tables import TargetTable, write_batch


def test_huge_exponents_are_bad_values_not_errors(spark):
    texts = ["1e9223372036854775807", "0e9223372036854775807", "1e-9223372036854775808", "1.5e00001", "1e99999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_amount(F.col("t")).cast("string"), amount_loses_precision(F.col("t")),
        convert(F.col("t"), T.DecimalType(9, 3)).cast("string")).collect()
    assert [r[0] for r in rows] == [None, "0.00", "0.00", "15.00", None]
    assert [r[2] for r in rows] == [None, "0.000", "0.000", "15.000", None]


def test_long_runs_of_spaces_split_in_linear_time(spark):
    line = spark.createDataFrame([("a" + " " * 200_000 + "b ,  c",)], "v string")
    started = time.time()
    fields = line.select(split_fields("v").alias("f")).first()["f"]
    assert [len(f) for f in fields] == [200_002, 1]
    assert time.time() - started < 10


def _land(folder, name, text, days_old=0):
    os.makedirs(os.path.join(folder, "input"), exist_ok=True)
    path = os.path.join(folder, "input", name)
    with open(path, "w") as f:
        f.write(text)
    then = time.time() - 60 - days_old * 86_400
    os.utime(path, (then, then))
    return path


def test_rows_without_a_ledger_entry_are_not_read(spark, tmp_path):
    rows = spark.createDataFrame([(n, 1, "Ann", "Oslo", Decimal("1.50")) for n in (1, 2)], TARGET_SCHEMA)
    target = TargetTable(spark, str(tmp_path / "t"))
    target.publish(rows, "q", 0, rows_per_write=1)
    write_batch(rows.select(*TARGET_COLUMNS), target.rows_dir, "q-1")  # a crash came before the ledger entry
    assert target.contents().count() == 2
    files = [n for _, _, names in os.walk(os.path.join(target.rows_dir, "batch_id=q-0")) for n in names if n.endswith(".parquet")]
    assert len(files) >= 2


def test_header_needs_the_token_as_first_field(spark):
    from landfall.operators import ingest

    lines = tagged(spark, "customer", ['"ID" ,name', "id", "name,id,city", "idx,a,b"])
    got = {r["line_no"]: r["status"] for r in ingest.classify(lines).collect()}
    assert (got[1], got[2]) == ("header", "header") and "header" not in (got[3], got[4])
