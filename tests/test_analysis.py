"""The analysis jobs against their DuckDB statements, and uploaded lines against Python's rules."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tillroll.operators.uploads import mark_rejected_files, split_upload_lines
from tillroll.plans import analysis
from tillroll.plans import analysis_sql as sql

CASES = {
    "customer_concentration": (analysis.customer_concentration_job, sql.CUSTOMER_CONCENTRATION_SQL),
    "customer_retention": (analysis.customer_retention_job, sql.CUSTOMER_RETENTION_SQL),
    "subcategory_affinity": (analysis.subcategory_affinity_job, sql.SUBCATEGORY_AFFINITY_SQL),
    "late_line_report": (analysis.late_line_report_job, sql.LATE_LINE_REPORT_SQL),
    "resend_corrections": (analysis.resend_corrections_job, sql.RESEND_CORRECTIONS_SQL),
    "merge_corrections": (analysis.merge_corrections_job, sql.MERGE_CORRECTIONS_SQL),
    "holiday_uplift": (analysis.holiday_uplift_job, sql.HOLIDAY_UPLIFT_SQL),
    "reconcile_study_sales": (analysis.reconcile_study_sales_job, sql.RECONCILE_STUDY_SALES_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("rows", ["tables_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, rows):
    job, statement = CASES[name]
    folder = request.getfixturevalue(rows)
    assert_same_rows(job(spark, folder), duckdb_result(statement, folder))


def test_uploaded_lines(spark):
    # Lines made up for this test, some damaged on purpose.
    rest = ",x" * 19
    cases = {
        f"7,a{rest}": (None, "a"),
        f'"7","a, ""b"""{rest}': (None, 'a, "b"'),
        f'7,12" wide{rest}': (None, '12" wide'),
        f"7,{rest}": (None, ""),
        f'7,"{rest}': ("quote", None),
        f'7,"a"b{rest}': ("quote", None),
        f"7,a{rest},": ("fields", None),
        "7": ("fields", None),
        f",a{rest}": ("row_id", None),
        f"Row ID,a{rest}": ("row_id", None),
        f"99999999999999999999,a{rest}": ("row_id", None),
    }
    rows = [(i, "bad.csv", i + 2, line) for i, line in enumerate(cases)]
    rows += [(90, "good.csv", 1, "header"), (91, "good.csv", 2, f"8,é{rest}"), (92, "good.csv", 3, "")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    got = {r.LineID: r for r in mark_rejected_files(split_upload_lines(lines)).collect()}
    assert [(got[i].Problem, got[i].OrderID) for i in range(len(cases))] == list(cases.values())
    assert sorted(got) == [*range(len(cases)), 91]
    assert all(got[i].FileRejected for i in range(len(cases))) and not got[91].FileRejected
    assert (got[91].RowID, got[91].OrderID, got[91].Profit) == (8, "é", "x")
