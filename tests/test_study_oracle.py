"""Every study job against its DuckDB statement on the small input tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tillroll.plans import study, study_sql

CASES = [
    ("company_daily_sales", study.company_daily_sales_job, study_sql.COMPANY_DAILY_SALES_SQL),
    ("daily_sales", study.daily_sales_job, study_sql.DAILY_SALES_SQL),
    ("fill_daily_gaps", study.fill_daily_gaps_job, study_sql.FILL_DAILY_GAPS_SQL),
    ("weekly_sales", study.weekly_sales_job, study_sql.WEEKLY_SALES_SQL),
    ("rolling_sales", study.rolling_sales_job, study_sql.ROLLING_SALES_SQL),
    ("weekday_profile", study.weekday_profile_job, study_sql.WEEKDAY_PROFILE_SQL),
    ("describe_series", study.describe_series_job, study_sql.DESCRIBE_SERIES_SQL),
    ("profit_margin", study.profit_margin_job, study_sql.PROFIT_MARGIN_SQL),
    ("weekly_sales_histogram", study.weekly_sales_histogram_job, study_sql.WEEKLY_SALES_HISTOGRAM_SQL),
    ("rolling_sales_histogram", study.rolling_sales_histogram_job, study_sql.ROLLING_SALES_HISTOGRAM_SQL),
    ("series_extent", study.series_extent_job, study_sql.SERIES_EXTENT_SQL),
    ("weekly_features", study.weekly_features_job, study_sql.WEEKLY_FEATURES_SQL),
    ("daily_features", study.daily_features_job, study_sql.DAILY_FEATURES_SQL),
    ("split_by_time", study.split_by_time_job, study_sql.SPLIT_BY_TIME_SQL),
    ("split_extent", study.split_extent_job, study_sql.SPLIT_EXTENT_SQL),
    ("fit_scaler", study.fit_scaler_job, study_sql.FIT_SCALER_SQL),
    ("standardize_features", study.standardize_features_job, study_sql.STANDARDIZE_FEATURES_SQL),
    ("lookback_windows", study.lookback_windows_job, study_sql.LOOKBACK_WINDOWS_SQL),
    ("naive_forecast_metrics", study.naive_forecast_metrics_job, study_sql.NAIVE_FORECAST_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_study_job_matches_sql(spark, tables_dir, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duckdb_result(sql, tables_dir), digits=5, rel=1e-6)
