"""Jobs on the fitted forecasters of all series: the weeks ahead, errors over several steps, ranges,
and which forecaster is worth its cost. Each ``*_job`` takes a SparkSession and a folder
holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import forecast, outlook
from tillroll.operators import features
from tillroll.plans.study import Forecasts
from tillroll.session import scratch_path

LAST_WEEK = "2018-12-30"  # the last full week of the warehouse calendar


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table below the shared folder, and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def forecast_next_weeks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of every series for the eight weeks after the data ends."""
    f = Forecasts(spark, tables_dir)
    return stored(outlook.forecast_weeks(f.study.weekly, f.models, f.metrics, f.scaler, f.keys, LAST_WEEK), "next-weeks")


def forecast_errors_by_horizon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of every model for forecasts of one to a whole lookback of steps ahead."""
    f = Forecasts(spark, tables_dir)
    test = f.study.scaled(f.scaler).where(F.col("Split") == "test")
    ahead = outlook.forecasts_ahead(test, f.models, f.keys)
    return outlook.errors_by_horizon(forecast.beside_actual(ahead, f.scaler, f.sales, f.keys, ["Horizon"]), f.keys)


def forecast_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width of every model's ranges and how often test sales fall inside; the ranges are stored."""
    f = Forecasts(spark, tables_dir)
    valid = forecast.predict_one_step(f.samples, f.models, f.scaler, f.sales, f.keys, "valid")
    widths = outlook.half_widths(valid, f.models, f.keys)
    return outlook.coverage(stored(outlook.forecast_ranges(f.predictions, widths, f.keys), "forecast-ranges"), widths, f.keys)


def forecast_winner_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one forecaster beats another by more than chance, for every series and grain."""
    f = Forecasts(spark, tables_dir)
    naive = features.naive_forecast(f.samples, f.scaler, f.keys)
    return outlook.compare_forecasters(f.predictions.unionByName(naive), f.keys)


def category_forecast_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categories of each region by how far their best model beats repeating the last value."""
    f = Forecasts(spark, tables_dir)
    naive = features.naive_forecast_metrics(f.samples, f.scaler, f.keys)
    return outlook.rank_against_naive(forecast.best_model(f.metrics, f.keys), naive, f.keys, "Region")
