"""Stored summaries that add up, spellings of one name, outdated holiday flags, and tables that stay
the same when their step runs again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.operators import sketches, variants
from tillroll.plans import analysis, warehouse
from tillroll.sources.tables import read_inputs


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def loaded(request, spark):
    folder = request.getfixturevalue(request.param)
    plan, calendar = warehouse.plan_full_load(spark, read_inputs(spark, folder), numbered=False)
    return folder, plan, calendar


def test_order_counts_of_every_grouping_are_close(spark, loaded):
    folder, plan, calendar = loaded
    facts = plan.new_facts.where("OrderID IS NOT NULL").join(plan.categories, "CategoryKey").join(calendar.select("DateKey", "Year", "Month"), "DateKey")
    rows = [tuple(r) for r in facts.select("Year", "Month", "Region", "Category", "OrderID").distinct().collect()]
    exact = {}
    for year, month, region, category, order in rows:
        for period, y, m in (("month", year, month), ("year", year, None), ("all", None, None)):
            for by_region in (True, False):
                for by_category in (True, False):
                    key = (period, y, m, by_region, region if by_region else None, by_category, category if by_category else None)
                    exact.setdefault(key, set()).add(order)
    found = {tuple(r[:-1]): r[-1] for r in analysis.order_count_rollup_job(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in exact.items())


def test_price_quantiles_have_close_ranks(spark, loaded):
    folder, plan, calendar = loaded
    facts = plan.new_facts.join(plan.categories, "CategoryKey").join(calendar.select("DateKey", "Year", "Month"), "DateKey")
    values = {}
    for r in facts.select("Category", "SubCategory", "Year", "Month", "Sales", "Quantity", "Discount").collect():
        price = None if r.Sales is None or not r.Quantity else float(r.Sales) / r.Quantity
        for measure, value in (("UnitPrice", price), ("Discount", None if r.Discount is None else float(r.Discount))):
            for month in (r.Month, None):
                if value is not None:
                    values.setdefault((r.Category, r.SubCategory, r.Year, month, measure), []).append(value)
    found = {tuple(r[:5]): r[5:] for r in analysis.price_quantiles_job(spark, folder).collect()}
    assert found.keys() == values.keys()
    for key, (count, *quantiles) in found.items():
        own = values[key]
        assert count == len(own) and quantiles == sorted(quantiles)
        for q, stated in zip(sketches.QUANTILES, quantiles):
            assert stated in own
            assert sum(v < stated for v in own) <= (q + 0.02) * count + 1e-9
            assert sum(v <= stated for v in own) >= (q - 0.02) * count - 1e-9


def test_spellings_differ_by_case_and_trailing_spaces_only(spark):
    categories = spark.createDataFrame([(1, "Home", "Café"), (2, "Home ", "CAFÉ"), (3, "home", "Cafe"), (4, " Home", "x")], "CategoryKey int, Category string, SubCategory string")
    facts = spark.createDataFrame(
        [(1, "East", "C1", 10.0), (1, None, "C1", 5.0), (2, "EAST", None, None), (3, "West", "C2", 0.0), (4, "West", "C2", -0.0), (3, "East", "c1", 15.0)],
        "CategoryKey int, Region string, CustomerID string, Sales double",
    ).withColumn("Sales", F.col("Sales").cast("decimal(10,2)"))
    found = {(r.Field, r.Value): (r.MainValue, r.FactCount, float(r.TotalSales), r.SalesShare) for r in variants.name_variants(facts, categories).collect()}
    assert found == {
        ("Category", "Home"): ("Home", 2, 15.0, 0.5),
        ("Category", "Home "): ("Home", 1, 0.0, 0.0),
        ("Category", "home"): ("Home", 2, 15.0, 0.5),
        ("SubCategory", "Café"): ("Café", 2, 15.0, 1.0),
        ("SubCategory", "CAFÉ"): ("Café", 1, 0.0, 0.0),
        ("Region", "East"): ("East", 2, 25.0, 1.0),
        ("Region", "EAST"): ("East", 1, 0.0, 0.0),
        ("CustomerID", "C1"): ("C1", 2, 15.0, 0.5),
        ("CustomerID", "c1"): ("C1", 1, 15.0, 0.5),
    }


STEPS = ["store_violations", "store_calendar", "store_categories", "store_monthly_summary", "store_category_summary"]


@pytest.mark.parametrize("name", STEPS)
def test_a_table_is_the_same_after_a_second_run(spark, tables_dir, name):
    wh, inputs = warehouse.fresh_warehouse(spark), read_inputs(spark, tables_dir)
    first = getattr(warehouse, name)(wh, inputs).toPandas()
    assert len(first)
    again = getattr(warehouse, name)(wh, inputs)
    assert_same_rows(again, first)
