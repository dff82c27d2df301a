"""Forecasting-study jobs: series, statistics, features, split, scaling,
windows and baseline errors, for many series at once or for the company.

Each ``*_job`` takes a SparkSession and a folder holding the input tables and
returns a DataFrame. Series are keyed by ``SERIES_KEYS`` (Region, Category as
given in the order lines) so the study runs for every series in parallel;
the ``company_*`` jobs use no key, as the single company-wide study does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import forecast
from tillroll.models.recurrent import GRU, LSTM
from tillroll.operators import features, series
from tillroll.operators.staging import study_lines
from tillroll.session import cut_lineage, scratch_path
from tillroll.sources.tables import read_inputs

SERIES_KEYS = ["Region", "Category"]


def study_input(spark: SparkSession, tables_dir: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The study's lines with the series key columns renamed from the line columns."""
    lines = study_lines(read_inputs(spark, tables_dir).order_lines)
    return lines.withColumnRenamed("region", "Region").withColumnRenamed("category", "Category").select(
        *keys, "Date", "order_id", "sales", "profit", "quantity"
    )


class Study:
    """The study's lazy frames for one input folder and one choice of keys."""

    def __init__(self, spark: SparkSession, tables_dir: str, keys: Sequence[str] = SERIES_KEYS):
        self.keys = list(keys)
        self.lines = study_input(spark, tables_dir, self.keys)

    @property
    def daily(self) -> DataFrame:
        return series.daily_sales(self.lines, self.keys)

    @cached_property
    def stored_daily(self) -> DataFrame:
        """The daily series, stored once: all that follows reads it several times."""
        return cut_lineage(self.daily)

    @property
    def dense(self) -> DataFrame:
        return series.fill_daily_gaps(self.stored_daily, self.keys)

    @property
    def weekly(self) -> DataFrame:
        return series.weekly_sales(self.dense, self.keys)

    @property
    def rolling(self) -> DataFrame:
        return series.rolling_sales(self.dense, self.keys)

    @property
    def weekly_features(self) -> DataFrame:
        return features.weekly_features(self.weekly, self.keys)

    @property
    def daily_features(self) -> DataFrame:
        return features.daily_features(self.rolling, self.keys)

    @property
    def rows(self) -> DataFrame:
        return features.feature_rows(self.weekly_features, self.daily_features, self.keys)

    @property
    def scaler(self) -> DataFrame:
        return features.fit_scaler(self.rows, self.keys)

    def scaled(self, scaler: DataFrame | None = None) -> DataFrame:
        return features.standardize(self.rows, scaler if scaler is not None else self.scaler, self.keys)

    def samples(self, scaler: DataFrame | None = None) -> DataFrame:
        return features.lookback_windows(self.scaled(scaler), self.keys)


def company_daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company-wide daily series straight from the study files."""
    return Study(spark, tables_dir, []).daily


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).daily


def fill_daily_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).dense


def weekly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).weekly


def rolling_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).rolling


def weekday_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return series.weekday_profile(s.dense, s.keys)


def describe_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return series.describe_series(s.dense, s.keys)


def profit_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return series.profit_margin(s.daily, s.keys)


def weekly_sales_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return series.histogram(s.weekly, s.keys, "Sales", 30)


def rolling_sales_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return series.histogram(s.rolling.where(F.col("Sales") > 0), s.keys, "Sales", 30)


def series_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return series.series_extent({"daily": s.dense, "weekly": s.weekly, "rolling": s.rolling}, s.keys)


def weekly_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).weekly_features


def daily_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).daily_features


def split_by_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return features.split_by_time(s.rows, s.keys)


def split_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return features.split_extent(s.rows, s.keys)


def fit_scaler_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).scaler.drop("Ordinal")


def standardize_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).scaled()


def lookback_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).samples()


def naive_forecast_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    scaler = s.scaler
    return features.naive_forecast_metrics(s.samples(scaler), scaler, s.keys)


# -- models ----------------------------------------------------------------


class Forecasts:
    """Samples, scaler and fitted models of one study run.

    Samples are written once to the shared folder, since fitting and scoring
    both read them; model rows are written once, so that scoring, history and
    metrics never train again.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, keys: Sequence[str] = SERIES_KEYS, kinds=(LSTM, GRU)):
        s = self.study = Study(spark, tables_dir, keys)
        self.keys = s.keys
        self.scaler = cut_lineage(s.scaler)
        self.samples = cut_lineage(s.samples(self.scaler))
        self.sales = features.unscaled_sales(s.rows, self.keys)
        frames = [forecast.fit_models(self.samples, self.keys, kind) for kind in kinds]
        models = frames[0]
        for f in frames[1:]:
            models = models.unionByName(f)
        self.models = forecast.persist_models(models, scratch_path(spark, "models"))

    @property
    def summary(self) -> DataFrame:
        return forecast.model_summary(self.models, self.keys)

    @property
    def history(self) -> DataFrame:
        return forecast.loss_history(self.models, self.keys)

    @property
    def predictions(self) -> DataFrame:
        return forecast.predict_one_step(self.samples, self.models, self.scaler, self.sales, self.keys)

    @property
    def metrics(self) -> DataFrame:
        return forecast.forecast_metrics(self.predictions, self.keys)


def train_lstm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Forecasts(spark, tables_dir, kinds=(LSTM,)).summary


def train_gru_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Forecasts(spark, tables_dir, kinds=(GRU,)).summary


def loss_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Forecasts(spark, tables_dir).history


def best_epoch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Forecasts(spark, tables_dir)
    return forecast.best_epoch(f.history, f.keys)


def predict_one_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Forecasts(spark, tables_dir).predictions


def forecast_study_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole study per series; the metrics table is written to the shared folder."""
    f = Forecasts(spark, tables_dir)
    metrics = f.metrics
    path = scratch_path(spark, "forecast_metrics")
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def best_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Forecasts(spark, tables_dir)
    return forecast.best_model(f.metrics, f.keys)


def company_forecast_study_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study on the single company-wide series."""
    return Forecasts(spark, tables_dir, keys=[]).metrics
