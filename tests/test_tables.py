"""Jobs over the landed tables against the row-at-a-time model, and laws that tie
their outputs together. Runs on the smallest scale and on the odd-rows copy."""

import collections
import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import model
from landfall.plans import ingestion, reports

SCALES = ["sf0.001", "odd"]


def _utc(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _model_records(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    out = {}
    for rt, table in (("customer", "customer_lines"), ("order", "order_lines")):
        rows = con.execute(
            f"SELECT file_path, line_no, value, landed_at FROM '{tables_dir}/{table}.parquet'"
        ).fetchall()
        rows = [dict(file_path=a, line_no=b, value=c, landed_at=_utc(d)) for a, b, c, d in rows]
        out[rt] = []
        for r in model.counted(rows):
            status, vals = model.classify(rt, r["value"])
            out[rt].append((r, status, vals))
    return out


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, _model_records(tables_dir)


def test_classification_matches_model(spark, scale):
    tables_dir, recs = scale
    got = {(r.file_path, r.line_no): r for r in ingestion.classify_lines(spark, tables_dir).collect()}
    expected = {(r["file_path"], r["line_no"]): (s, v) for rt in recs for r, s, v in recs[rt]}
    assert set(got) == set(expected)
    for k, (status, vals) in expected.items():
        row = got[k]
        assert row.status == status, k
        assert (row.key_id, row.order_id, row.name, row.city, row.amount) == (
            vals.get("key_id"), vals.get("order_id"), vals.get("name"), vals.get("city"),
            vals.get("amount"),
        ), k


def test_counter_laws(spark, scale):
    tables_dir, _ = scale
    counters = {r.record_type: r for r in ingestion.ingest_metrics(spark, tables_dir).collect()}
    per_file = ingestion.metrics_per_file(spark, tables_dir)
    sums = {
        r.record_type: r
        for r in per_file.groupBy("record_type")
        .agg(*[F.sum(c).alias(c) for c in ("lines", "blank", "header", "too_few_fields", "bad_value", "ok")])
        .collect()
    }
    for rt, c in counters.items():
        s = sums[rt]
        assert s.blank + s.header + s.too_few_fields + s.bad_value + s.ok == s.lines
        assert (c.rows_skipped_header, c.rows_skipped_parse, c.rows_parsed_ok) == (
            s.header, s.too_few_fields + s.bad_value, s.ok,
        )
    rejected = ingestion.rejected_rows(spark, tables_dir).count()
    assert ingestion.reject_summary(spark, tables_dir).agg(F.sum("lines")).collect()[0][0] == rejected
    windows = ingestion.windowed_line_counts(spark, tables_dir)
    assert windows.filter(F.col("headers") + F.col("rejected") + F.col("ok") != F.col("lines")).count() == 0


def test_dimension_reports(spark, scale):
    tables_dir, recs = scale
    good = [(r, v) for r, s, v in recs["customer"] if s == "ok"]
    last = {}
    for r, v in sorted(good, key=lambda x: (x[0]["landed_at"], x[0]["file_path"].encode(), x[0]["line_no"])):
        last[v["key_id"]] = (v["name"], v["city"])
    latest = {r.id: (r.name, r.city) for r in reports.latest_customers(spark, tables_dir).collect()}
    assert latest == last
    versions = reports.customer_versions(spark, tables_dir)
    assert versions.count() == len(good)
    assert versions.filter(F.col("valid_to").isNull()).count() == len(last)
    assert reports.customer_changes(spark, tables_dir).count() == len(good) - len(last)


def test_sketches_within_bounds(spark, scale):
    tables_dir, recs = scale
    amounts = sorted(v["amount"] for _, s, v in recs["order"] if s == "ok")
    n = len(amounts)
    for row in reports.approx_amount_quantiles(spark, tables_dir).collect():
        assert row.amount in set(amounts)
        rank = sum(1 for a in amounts if a <= row.amount)
        assert (row.q - 0.01) * n <= rank <= (row.q + 0.01) * n
    counts = collections.Counter(v["key_id"] for _, s, v in recs["order"] if s == "ok")
    heavy = {r.customer_id: r.lines_est for r in reports.approx_heavy_customers(spark, tables_dir).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in heavy
        if c < 0.005 * n:
            assert key not in heavy
    for key, est in heavy.items():
        assert abs(est - counts[key]) <= 0.005 * n
