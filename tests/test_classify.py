"""Statuses, typed values and counters of customer and order lines."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

import model
from helpers import tagged
from landfall.operators import ingest, metrics

# Made-up customer and order lines covering every status and conversion rule.
CUSTOMER_LINES = [
    ("\ufeffID,Name,City", "header", None),
    ("  id , name", "header", None),
    ('"Id","name","city"', "header", None),
    ("id", "header", None),
    ("", "blank", None),
    (" \t", "blank", None),
    ("\u2003", "blank", None),
    ("\u00a0", "too_few_fields", None),
    ("\ufeff", "too_few_fields", None),
    ("11,A", "too_few_fields", None),
    ('10,"open,B', "too_few_fields", None),
    ("identifier,name,city", "bad_value", None),
    ("name,id,city", "bad_value", None),
    (" \ufeffid,name,city", "bad_value", None),
    ("1.0,A,B", "bad_value", None),
    ("2147483648,A,B", "bad_value", None),
    (",A,B", "bad_value", None),
    ("5,,", "ok", (5, "", "")),
    ("\ufeff3,A,B", "ok", (3, "A", "B")),
    ("\t+007 ,A,B,extra", "ok", (7, "A", "B")),
    ("-1,A,B", "ok", (-1, "A", "B")),
    ("\u0663,A,B", "ok", (3, "A", "B")),
    ("\uff11\uff12,A,B", "ok", (12, "A", "B")),
    ("0x1F,A,B", "bad_value", None),
    ("1_000,A,B", "bad_value", None),
    ("12a,A,B", "bad_value", None),
    ("-2147483648,A,B", "ok", (-2147483648, "A", "B")),
]

ORDER_LINES = [
    ("ORDER_ID,customer_id,amount", "header", None),
    ("1,1,1e3", "ok", Decimal("1000.00")),
    ("2,1,-.5", "ok", Decimal("-0.50")),
    ("3,1,1.005", "ok", Decimal("1.01")),
    ('4,1," 12.5 "', "ok", Decimal("12.50")),
    ("5,1,1,000.50", "ok", Decimal("1.00")),
    ("6,1,9999999999999999.99", "ok", Decimal("9999999999999999.99")),
    ("7,1", "too_few_fields", None),
    ("8,1,", "bad_value", None),
    ("9,x,1", "bad_value", None),
    ("10,1,NaN", "bad_value", None),
    ('11,1,"1,000.50"', "bad_value", None),
    ("12,1,2.675", "ok", Decimal("2.68")),
    ("13,1,1E+16", "bad_value", None),
    ("14,1,150000,50", "ok", Decimal("150000.00")),
    ("15,1,Infinity", "bad_value", None),
    ("16,1,0x10", "bad_value", None),
    ("17,1,1 000", "bad_value", None),
    ("18,1,9999999999999999.995", "bad_value", None),
    ("19,1,1e-999999999", "ok", Decimal("0.00")),
    ("20,1,5e999999999999999999999", "bad_value", None),
    ("21,1,0e999999999999999999999", "ok", Decimal("0.00")),
    ("22,1,+.5", "ok", Decimal("0.50")),
    ("23,1,\u0663.\u0665", "ok", Decimal("3.50")),
    ("24,1,-0.004", "ok", Decimal("0.00")),
]


def _classify(spark, record_type, lines):
    df = ingest.classify(tagged(spark, record_type, [line for line, _, _ in lines]))
    return df.orderBy("line_no").collect()


def test_customer_statuses(spark):
    rows = _classify(spark, "customer", CUSTOMER_LINES)
    for row, (line, status, typed) in zip(rows, CUSTOMER_LINES):
        assert row.status == status, line
        if typed:
            assert (row.key_id, row.name, row.city) == typed, line
        else:
            assert row.key_id is None and row.name is None


def test_order_statuses(spark):
    rows = _classify(spark, "order", ORDER_LINES)
    for row, (line, status, amount) in zip(rows, ORDER_LINES):
        assert row.status == status, line
        assert row.amount == amount, line
        if status == "ok":
            assert row.order_id == int(line.split(",")[0])


def test_counters_and_rejects(spark):
    c = ingest.classify(tagged(spark, "customer", [line for line, _, _ in CUSTOMER_LINES[:21]]))
    o = ingest.classify(tagged(spark, "order", [line for line, _, _ in ORDER_LINES[:12]], "/in/o.csv"))
    counts = {r.record_type: r for r in metrics.ingest_counters(c.unionByName(o)).collect()}
    assert (counts["customer"].rows_skipped_header, counts["customer"].rows_skipped_parse) == (4, 10)
    assert counts["customer"].rows_parsed_ok == 4
    assert (counts["order"].rows_skipped_header, counts["order"].rows_skipped_parse) == (1, 5)
    assert counts["order"].rows_parsed_ok == 6
    rejects = ingest.rejects(c).collect()
    assert len(rejects) == 10
    assert {r.reason for r in rejects} == {"too_few_fields", "bad_value"}


def test_counters_present_without_lines(spark):
    c = ingest.classify(tagged(spark, "customer", ["id,name,city"]))
    counts = {r.record_type: tuple(r)[1:] for r in metrics.ingest_counters(c).collect()}
    assert counts == {"customer": (1, 0, 0), "order": (0, 0, 0)}


def test_strict_ingestion_names_the_line(spark):
    import pytest
    from pyspark.errors import PySparkException

    bad = ingest.strict(ingest.classify(tagged(spark, "customer", ["id,name", "1,a,b", "x,a,b"])))
    with pytest.raises(PySparkException) as err:
        bad.collect()
    assert "/in/a.csv:3" in str(err.value)
    good = ingest.strict(ingest.classify(tagged(spark, "customer", ["id,name", "1,a,b", ""])))
    assert [r.key_id for r in good.collect()] == [1]


# Made-up amount texts for the property test.
AMOUNTS = st.from_regex(r"\A[+-]?[0-9]{0,20}(\.[0-9]{0,6})?([eE][+-]?[0-9]{1,3})?\Z", fullmatch=True)


@settings(max_examples=20, deadline=None)
@given(st.lists(AMOUNTS, min_size=1, max_size=60))
def test_amounts_match_model(spark, texts):
    lines = [f"{i},7,{t}" for i, t in enumerate(texts)]
    rows = ingest.classify(tagged(spark, "order", lines)).orderBy("line_no").collect()
    for row, text in zip(rows, texts):
        expected = model.parse_amount(text)
        assert row.amount == expected, text
