"""Every warehouse job against its DuckDB statement on the small input tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tillroll.plans import warehouse
from tillroll.plans import warehouse_sql as sql

CASES = [
    ("load_warehouse", warehouse.load_warehouse_job, sql.LOAD_WAREHOUSE_SQL),
    ("validate_sales_files", warehouse.validate_sales_files_job, sql.VALIDATE_SALES_FILES_SQL),
    ("stage_sales", warehouse.stage_sales_job, sql.STAGE_SALES_SQL),
    ("unparsed_order_dates", warehouse.unparsed_order_dates_job, sql.UNPARSED_ORDER_DATES_SQL),
    ("new_categories", warehouse.new_categories_job, sql.NEW_CATEGORIES_SQL),
    ("agg_monthly_sales", warehouse.agg_monthly_sales_job, sql.AGG_MONTHLY_SALES_SQL),
    ("agg_category_sales", warehouse.agg_category_sales_job, sql.AGG_CATEGORY_SALES_SQL),
    ("build_calendar", warehouse.build_calendar_job, sql.BUILD_CALENDAR_SQL),
    ("flag_holidays", warehouse.flag_holidays_job, sql.FLAG_HOLIDAYS_SQL),
    ("replayed_lines", warehouse.replayed_lines_job, sql.REPLAYED_LINES_SQL),
    ("load_audit", warehouse.load_audit_job, sql.LOAD_AUDIT_SQL),
    ("report_kpis", warehouse.report_kpis_job, sql.REPORT_KPIS_SQL),
    ("report_category_breakdown", warehouse.report_category_breakdown_job, sql.REPORT_CATEGORY_BREAKDOWN_SQL),
    ("report_holiday_sales", warehouse.report_holiday_sales_job, sql.REPORT_HOLIDAY_SALES_SQL),
    ("report_monthly_trend", warehouse.report_monthly_trend_job, sql.REPORT_MONTHLY_TREND_SQL),
    ("report_subcategory_rank", warehouse.report_subcategory_rank_job, sql.REPORT_SUBCATEGORY_RANK_SQL),
    ("verify_load_counts", warehouse.verify_load_counts_job, sql.VERIFY_LOAD_COUNTS_SQL),
    ("reset_warehouse", warehouse.reset_warehouse_job, sql.RESET_WAREHOUSE_SQL),
    ("create_warehouse", warehouse.create_warehouse_job, sql.CREATE_WAREHOUSE_SQL),
    ("load_holidays", warehouse.load_holidays_job, sql.LOAD_HOLIDAYS_SQL),
    ("validate_holidays", warehouse.validate_holidays_job, sql.VALIDATE_HOLIDAYS_SQL),
    ("duplicate_row_ids", warehouse.duplicate_row_ids_job, sql.DUPLICATE_ROW_IDS_SQL),
    ("order_landing_files", warehouse.order_landing_files_job, sql.ORDER_LANDING_FILES_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_warehouse_job_matches_sql(spark, tables_dir, name, job, statement):
    assert_same_rows(job(spark, tables_dir), duckdb_result(statement, tables_dir))


# Columns that depend on the order of lines sharing a file and a RowID, which
# the load leaves open.
TIE_COLUMNS = {"load_warehouse": ["SalesKey"], "replayed_lines": ["FirstSalesKey"]}


@pytest.mark.parametrize("name,job,statement", CASES[:11], ids=[c[0] for c in CASES[:11]])
def test_warehouse_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, statement):
    got = job(spark, odd_dir)
    expected = duckdb_result(statement, odd_dir)
    drop = TIE_COLUMNS.get(name, [])
    assert_same_rows(got.drop(*drop), expected.drop(columns=drop))
    if name == "load_warehouse":
        keys = sorted(r[0] for r in got.select("SalesKey").collect())
        assert keys == list(range(1, len(keys) + 1))
