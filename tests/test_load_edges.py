"""The incremental load on hand-made files: in-file repeats, replays across
files, unreadable dates, shared holiday dates, rejected files and re-runs.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans.store import Warehouse
from tillroll.plans.warehouse import load_warehouse
from tillroll.schemas import RAW_LINE_WITH_FILE
from tillroll.sources.tables import Inputs

START, END = "2016-01-01", "2016-12-31"


def _line(row_id, order, date, customer, category, sub, sales, file, quantity="1", name="Ann", discount="0.1"):
    return (
        row_id, order, date, date, "Ground", customer, name, "Consumer", "Land", "Town", "State", "00001",
        "East", "P1", category, sub, "Thing", sales, quantity, discount, "1.00", file,
    )


def _inputs(spark, lines, files):
    order_lines = spark.createDataFrame(lines, RAW_LINE_WITH_FILE)
    landed = spark.createDataFrame(
        [(f, dt.datetime(2017, 1, i + 1), "UTF-8", "CRLF") for i, f in enumerate(files)],
        "file_name string, landed_at timestamp, encoding string, line_ending string",
    )
    holidays = spark.createDataFrame(
        [("2016-07-04", "Independence Day", "Monday", "7", "4", "2016"),
         ("2016-07-04", "Made-up Day", "Monday", "7", "4", "2016")],
        "holiday_date string, holiday string, week_day string, month string, day string, year string",
    )
    return Inputs(order_lines=order_lines, landed_files=landed, holiday_dates=holidays)


BASE = [
    _line(1, "O1", "11/8/2016", "C1", "Furniture", "Chairs", "10.005", "sales_chunk_1.csv"),
    _line(2, "O1", "11/8/2016", "C1", "Furniture", "Chairs", "10.01", "sales_chunk_1.csv"),
    _line(3, "O2", "7/4/2016", "C2", "Technology", "Phones", "20.00", "sales_chunk_1.csv"),
    _line(4, "O3", "2/30/2016", "C3", "Technology", "Phones", "5.00", "sales_chunk_1.csv"),
    _line(5, "O1", "11/8/2016", "C1", "Furniture", "Tables", "10.01", "sales_chunk_2.csv"),
    _line(6, "O1", "11/8/2016", "C1", "Technology", "Phones", "30.00", "sales_chunk_2.csv"),
]
FILES = ["sales_chunk_1.csv", "sales_chunk_2.csv"]


@pytest.fixture()
def loaded(spark, scratch):
    root = f"{scratch}/wh"
    facts = load_warehouse(spark, _inputs(spark, BASE, FILES), root, START, END)
    return root, facts


def test_chunks_load_as_files_one_after_another(spark, loaded):
    root, facts = loaded
    rows = sorted(facts.collect(), key=lambda r: r.SalesKey)
    assert [r.SalesKey for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].Sales == Decimal("10.01")
    assert rows[2].IsHoliday is True and rows[3].DateKey is None and rows[3].IsHoliday is False
    wh = Warehouse(spark, root)
    assert wh.read("dim_category").count() == 3
    monthly = wh.read("agg_monthly_sales").collect()
    assert len(monthly) == 3
    assert sum(r.TotalSales for r in monthly) == Decimal("70.02")
    assert sum(r.OrderCount for r in monthly) == 3
    cats = wh.read("agg_category_sales").collect()
    assert len(cats) == 2 and sum(r.TotalSales for r in cats) == Decimal("75.02")
    assert wh.read("dim_time").count() == 366
    assert wh.read("staging_sales").count() == 0


def test_category_keys_follow_first_file_then_name(spark, loaded):
    root, _ = loaded
    cats = {(r.Category, r.SubCategory): r.CategoryKey for r in Warehouse(spark, root).read("dim_category").collect()}
    assert cats == {("Furniture", "Chairs"): 1, ("Technology", "Phones"): 2, ("Furniture", "Tables"): 3}


def test_a_second_run_changes_nothing(spark, loaded):
    root, facts = loaded
    before = sorted(tuple(r) for r in facts.collect())
    again = load_warehouse(spark, _inputs(spark, BASE, FILES), root, START, END)
    assert sorted(tuple(r) for r in again.collect()) == before
    assert Warehouse(spark, root).read("dim_category").count() == 3


def test_one_file_holding_both_chunks_keeps_every_line(spark, scratch):
    merged = [tuple(list(r[:-1]) + ["sales_chunk_1.csv"]) for r in BASE]
    facts = load_warehouse(spark, _inputs(spark, merged, FILES[:1]), f"{scratch}/wh", START, END)
    assert facts.count() == 6


@pytest.mark.parametrize(
    "bad",
    [
        _line(7, "O9", "1/1/2030", "C9", "Furniture", "Chairs", "1.00", "sales_chunk_3.csv"),
        _line(7, "O9", "5/5/2016", "C9", "Furniture", "Chairs", "1.00", "sales_chunk_3.csv", quantity="two"),
        _line(7, "O9", "5/5/2016", "C9", "Furniture", "Chairs", "1.00", "sales_chunk_3.csv", name="N" * 51),
        _line(7, "O9", "5/5/2016", "C9", "Furniture", "Chairs", "1,204.50", "sales_chunk_3.csv"),
    ],
    ids=["outside-calendar", "quantity-text", "long-name", "thousands-separator"],
)
def test_a_bad_line_rejects_its_file_and_the_rest_loads(spark, scratch, bad):
    good = _line(8, "O8", "5/5/2016", "C8", "Furniture", "Chairs", "2.00", "sales_chunk_3.csv")
    root = f"{scratch}/wh"
    facts = load_warehouse(spark, _inputs(spark, BASE + [bad, good], FILES + ["sales_chunk_3.csv"]), root, START, END)
    assert facts.count() == 5
    wh = Warehouse(spark, root, schemas=__import__("tillroll.plans.warehouse", fromlist=["RUN_LOG_SCHEMAS"]).RUN_LOG_SCHEMAS)
    assert {r.SourceFile for r in wh.read("load_quarantine").collect()} == {"sales_chunk_3.csv"}
    audit = {r.FileName: r for r in wh.read("load_audit").collect()}
    assert audit["sales_chunk_3.csv"].Status == "rejected" and audit["sales_chunk_3.csv"].LinesRead == 2


def test_text_compares_exactly(spark, scratch):
    lines = BASE[:3] + [_line(9, "O4", "3/3/2016", "C4", "furniture ", "Chairs", "1.00", "sales_chunk_2.csv")]
    root = f"{scratch}/wh"
    load_warehouse(spark, _inputs(spark, lines, FILES), root, START, END)
    cats = {r.Category for r in Warehouse(spark, root).read("dim_category").collect()}
    assert cats == {"Furniture", "Technology", "furniture "}


def test_null_key_parts_match_on_replay(spark, scratch):
    lines = [
        _line(1, None, "2/30/2016", "C1", "Furniture", "Chairs", "3.00", "sales_chunk_1.csv"),
        _line(1, None, "2/30/2016", "C1", "Furniture", "Chairs", "3.00", "sales_chunk_2.csv"),
    ]
    facts = load_warehouse(spark, _inputs(spark, lines, FILES), f"{scratch}/wh", START, END)
    assert facts.count() == 1
    assert facts.where(F.col("DateKey").isNull()).count() == 1
