"""Ingestion of a third record type through the schema-driven path."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import tagged
from landfall.operators.records_any import classify_any, ingest_strict, ingest_tolerant

NATION = T.StructType(
    [
        T.StructField("n_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", T.LongType()),
    ]
)
# Made-up nation lines, including a header, a blank line and malformed rows.
LINES = [
    "N_NATIONKEY,n_name,n_regionkey",
    "0,ALGERIA,0",
    '1,"ARGENTINA, REP",1',
    "",
    "2,BRAZIL",
    "x,CANADA,1",
    "٤,EGYPT,4",
]


def test_statuses_and_values(spark):
    rows = classify_any(tagged(spark, "nation", LINES), "n_nationkey", NATION).orderBy("line_no").collect()
    assert [r.status for r in rows] == ["header", "ok", "ok", "blank", "too_few_fields", "bad_value", "ok"]
    assert (rows[2].n_nationkey, rows[2].n_name, rows[2].n_regionkey) == (1, "ARGENTINA, REP", 1)
    assert rows[6].n_nationkey == 4


def test_header_test_off_without_token(spark):
    rows = classify_any(tagged(spark, "nation", LINES[:1]), None, NATION).collect()
    assert rows[0].status == "bad_value"


def test_tolerant_with_a_step(spark):
    out = ingest_tolerant(
        tagged(spark, "nation", LINES),
        "n_nationkey",
        NATION,
        step=lambda df: df.select("*", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("copy")),
    )
    assert out.count() == 6


def test_strict_fails_on_malformed(spark):
    with pytest.raises(PySparkException) as err:
        ingest_strict(tagged(spark, "nation", LINES), "n_nationkey", NATION).collect()
    assert "/in/a.csv:5" in str(err.value) or "/in/a.csv:6" in str(err.value)
    clean = ingest_strict(tagged(spark, "nation", LINES[:4]), "n_nationkey", NATION)
    assert clean.count() == 2
