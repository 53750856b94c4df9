"""Jobs run on a small landing history, with results worked out by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from helpers import T0, lines_table
from landfall.plans import ingestion, merges, reports


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Landings over a month. All lines are made up."""
    files = {
        ("customer", "/c/a.csv", 0): ["id,name,city", "1,Ann,Oslo", "2,Bob,Rome", "2,Bob,Rome"],
        ("customer", "/c/b.csv", 15 * 24): ["1,Ann,Bergen", "3,Cy,Paris"],
        ("customer", "/c/c.csv", 25 * 24): ["2,Bob,Rome", "4,Di"],
        ("order", "/o/a.csv", 1): ["10,1,5.005", "11,1,1e0", "12,2,7.10"],
        ("order", "/o/b.csv", 30 * 24 - 3): ["13,2,3,x"],
    }
    folder = tmp_path_factory.mktemp("tables")
    for kind in ("customer", "order"):
        rows = [(path, n, text, T0 + timedelta(hours=h)) for (k, path, h), texts in files.items() if k == kind for n, text in enumerate(texts, 1)]
        lines_table(spark, rows).write.parquet(f"{folder}/{kind}_lines.parquet")
    return str(folder)


def _rows(df, *names):
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=str)


def test_line_profiles(spark, history):
    assert _rows(ingestion.field_count_profile(spark, history), "record_type", "n_fields", "lines", "files") == [
        ("customer", 2, 1, 1), ("customer", 3, 6, 3), ("order", 3, 3, 1), ("order", 4, 1, 1)]
    assert _rows(ingestion.repeated_data_lines(spark, history), "record_type", "lines", "files") == [("customer", 3, 2)]
    assert _rows(ingestion.correction_requests(spark, history), "file_path", "line_no", "line", "reason", "record_id") == [
        ("/c/c.csv", 2, "4,Di", "too_few_fields", 4)]


def test_order_reports(spark, history):
    assert _rows(reports.rounded_amounts(spark, history), "order_id", "amount_text", "amount") == [(10, "5.005", Decimal("5.01"))]
    days = reports.approx_daily_customers(spark, history)
    assert sorted(r[1] for r in days.collect()) == [1, 2]


def test_merged_customer_tables_equal_those_built_at_once(spark, history):
    for merged, whole in ((merges.merge_customer_dimension, reports.latest_customers), (merges.merge_customer_history, reports.customer_versions)):
        want = whole(spark, history)
        assert _rows(merged(spark, history), *want.columns) == _rows(want, *want.columns)
        assert want.count() == (3 if whole is reports.latest_customers else 6)
