"""Uploaded files in a loaded warehouse, against taking their lines one file at a time in Python."""

from __future__ import annotations

import pytest

from tillroll.operators.staging import stage_lines
from tillroll.operators.uploads import as_sales_lines, split_upload_lines
from tillroll.operators.validation import line_violations
from tillroll.plans import analysis, warehouse
from tillroll.plans.store import Warehouse
from tillroll.sources.tables import read_inputs

KEY = ("OrderID", "DateKey", "Sales", "CustomerID")


def rows_of(wh: Warehouse, table: str) -> list[tuple]:
    return sorted((tuple(r) for r in wh.read(table).collect()), key=repr)


@pytest.mark.parametrize("rows", ["tables_dir", "odd_dir"])
def test_uploads_load_like_one_file_after_the_other(spark, request, scratch, rows):
    folder = request.getfixturevalue(rows)
    warehouse.load_warehouse(spark, read_inputs(spark, folder), scratch)
    wh = Warehouse(spark, scratch, schemas=warehouse.RUN_LOG_SCHEMAS)
    lines = spark.read.parquet(f"{folder}/upload_lines.parquet")
    old_facts, old_categories = rows_of(wh, "fact_sales"), rows_of(wh, "dim_category")
    stored = {tuple(r) for r in wh.read("fact_sales").select(*KEY).collect()}

    sales = as_sales_lines(split_upload_lines(lines))
    violations = line_violations(sales, warehouse.CALENDAR_START, warehouse.CALENDAR_END).collect()
    rejected = {r.SourceFile for r in violations}
    staged = [r for r in stage_lines(sales, keep=("line_id",)).collect() if r.SourceFile not in rejected]
    expected = []
    for name in sorted({r.SourceFile for r in staged}):
        own = sorted((r for r in staged if r.SourceFile == name), key=lambda r: r.line_id)
        new = [r for r in own if tuple(r[k] for k in KEY) not in stored]
        stored |= {tuple(r[k] for k in KEY) for r in new}
        expected += new

    added = sorted(analysis.load_uploads_to_warehouse(wh, lines).collect(), key=lambda r: r.SalesKey)
    assert rejected and expected
    assert [r.SalesKey for r in added] == list(range(len(old_facts) + 1, len(old_facts) + len(expected) + 1))
    pairs = {r.CategoryKey: (r.Category, r.SubCategory) for r in wh.read("dim_category").collect()}
    columns = [*KEY, "Segment", "City", "State", "Region", "Quantity", "Discount", "Profit"]
    assert [(*(r[c] for c in columns), *pairs[r.CategoryKey]) for r in added] == [
        (*(r[c] for c in columns), r.Category, r.SubCategory) for r in expected
    ]
    assert set(old_facts) <= set(rows_of(wh, "fact_sales")) and set(old_categories) <= set(rows_of(wh, "dim_category"))
    assert rejected <= {r.SourceFile for r in wh.read("load_quarantine").collect()}
    assert wh.read("staging_sales").count() == 0

    tables = ["fact_sales", "dim_category", "agg_monthly_sales", "agg_category_sales", "load_quarantine"]
    before = {t: rows_of(wh, t) for t in tables}
    assert analysis.load_uploads_to_warehouse(wh, lines).count() == 0
    assert {t: rows_of(wh, t) for t in tables} == before
