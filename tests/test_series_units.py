"""Small hand-made series with known answers for each series and feature operator."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_week, monday_weekday, us_week, us_weekday, week_ending_sunday
from tillroll.models.forecast import best_epoch
from tillroll.operators import features, series


def _daily(spark, values):
    rows = [(dt.date.fromisoformat(d), v, 0, 0, 0) for d, v in values]
    return spark.createDataFrame(rows, "Date date, Sales int, Profit int, Quantity int, OrderCount int").select(
        "Date",
        F.col("Sales").cast("decimal(38,4)").alias("Sales"),
        F.col("Profit").cast("decimal(38,4)").alias("Profit"),
        F.col("Quantity").cast("bigint").alias("Quantity"),
        F.col("OrderCount").cast("bigint").alias("OrderCount"),
    )


@pytest.fixture()
def sparse(spark):
    return _daily(spark, [("2016-01-01", 7), ("2016-01-03", 14), ("2016-01-08", 21)])


def test_fill_daily_gaps_adds_zero_days(sparse):
    dense = series.fill_daily_gaps(sparse, []).orderBy("Date").collect()
    assert [float(r.Sales) for r in dense] == [7, 0, 14, 0, 0, 0, 0, 21]
    assert dense[0].Date == dt.date(2016, 1, 1) and dense[-1].Date == dt.date(2016, 1, 8)


def test_weekly_sums_are_labelled_by_sunday(sparse):
    weekly = series.weekly_sales(series.fill_daily_gaps(sparse, []), []).orderBy("Date").collect()
    assert [(r.Date, float(r.Sales)) for r in weekly] == [(dt.date(2016, 1, 3), 21.0), (dt.date(2016, 1, 10), 21.0)]


def test_rolling_mean_uses_the_days_that_exist(sparse):
    rolling = series.rolling_sales(series.fill_daily_gaps(sparse, []), []).orderBy("Date").collect()
    assert [round(r.Sales, 6) for r in rolling] == [7, 3.5, 7, 5.25, 4.2, 3.5, 3, 5]


def test_series_keys_keep_null_as_its_own_series(spark):
    rows = [("East", "2016-01-01", 1), ("East", "2016-01-03", 2), (None, "2016-01-01", 5), (None, "2016-01-02", 6)]
    df = spark.createDataFrame(rows, "Region string, d string, s int").select(
        "Region",
        F.col("d").cast("date").alias("Date"),
        F.col("s").cast("decimal(38,4)").alias("Sales"),
        F.lit(0).cast("decimal(38,4)").alias("Profit"),
        F.lit(0).cast("bigint").alias("Quantity"),
        F.lit(1).cast("bigint").alias("OrderCount"),
    )
    dense = series.fill_daily_gaps(df, ["Region"]).collect()
    by_region = {}
    for r in dense:
        by_region.setdefault(r.Region, []).append(r)
    assert len(by_region["East"]) == 3 and len(by_region[None]) == 2


def test_describe_interpolates_quartiles(spark):
    df = _daily(spark, [(f"2016-01-0{i}", i) for i in range(1, 5)])
    rows = {r.Measure: r for r in series.describe_series(df, []).collect()}
    s = rows["Sales"]
    assert s.Count == 4 and s.Mean == 2.5
    assert math.isclose(s.Std, 1.290994, rel_tol=1e-6)
    assert (s.Q1, s.Median, s.Q3) == (1.75, 2.5, 3.25)


def test_describe_std_is_null_for_one_day(spark):
    df = _daily(spark, [("2016-01-01", 3)])
    assert series.describe_series(df, []).where("Measure = 'Sales'").first().Std is None


def test_histogram_last_bin_holds_the_maximum(spark):
    df = _daily(spark, [(f"2016-01-0{i}", i) for i in range(1, 5)])
    rows = series.histogram(df, [], "Sales", bins=3).orderBy("Bin").collect()
    assert [r.Count for r in rows] == [1, 1, 2]
    assert rows[0].Lo == 1.0 and rows[-1].Hi == 4.0


def test_histogram_of_a_constant_widens_by_half(spark):
    df = _daily(spark, [("2016-01-01", 5), ("2016-01-02", 5)])
    rows = series.histogram(df, [], "Sales", bins=30).orderBy("Bin").collect()
    assert len(rows) == 30 and rows[0].Lo == 4.5 and math.isclose(rows[-1].Hi, 5.5)
    assert sum(r.Count for r in rows) == 2


def _feature_rows(spark, values, split="train", grain="weekly"):
    rows = [(grain, dt.date(2015, 1, 1) + dt.timedelta(days=7 * i), split, [float(v)] * 8) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "Grain string, Date date, Split string, Raw array<double>")


def test_scaler_uses_population_std(spark):
    scaler = features.fit_scaler(_feature_rows(spark, [1, 2, 3, 4]), []).where("Feature = 'Sales'").first()
    assert scaler.Mean == 2.5 and math.isclose(scaler.Scale, 1.118034, rel_tol=1e-6)


def test_scaler_ignores_other_splits_and_maps_zero_spread_to_one(spark):
    rows = _feature_rows(spark, [3, 3, 3]).unionByName(_feature_rows(spark, [100, 200], split="test"))
    s = features.fit_scaler(rows, []).where("Feature = 'Sales'").first()
    assert s.Mean == 3.0 and s.Scale == 1.0


def test_lookback_windows_take_previous_rows_oldest_first(spark):
    rows = [("weekly", dt.date(2015, 1, 1) + dt.timedelta(days=7 * i), "train", [float(v)]) for i, v in enumerate([1, 2, 3, 4])]
    scaled = spark.createDataFrame(rows, "Grain string, Date date, Split string, Features array<double>")
    samples = features.lookback_windows(scaled, [], {"weekly": 2}).orderBy("Date").collect()
    assert [([x[0] for x in r.X], r.y) for r in samples] == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0)]


def test_lookback_windows_never_cross_a_split(spark):
    rows = [("weekly", dt.date(2015, 1, 1) + dt.timedelta(days=7 * i), "train" if i < 3 else "valid", [float(i)]) for i in range(5)]
    scaled = spark.createDataFrame(rows, "Grain string, Date date, Split string, Features array<double>")
    samples = features.lookback_windows(scaled, [], {"weekly": 2}).collect()
    assert [(r.Split, r.y) for r in samples] == [("train", 2.0)]


def test_error_metrics(spark):
    pairs = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "Actual double, Predicted double")
    m = features.error_metrics(pairs, []).first()
    assert m.Samples == 3 and math.isclose(m.MSE, 5 / 3) and math.isclose(m.RMSE, math.sqrt(5 / 3)) and m.MAE == 1.0


def test_best_epoch_takes_the_earliest_tie(spark):
    history = spark.createDataFrame(
        [("GRU", "weekly", 1, 1.0, 0.9), ("GRU", "weekly", 2, 0.8, 0.4), ("GRU", "weekly", 3, 0.7, 0.4)],
        "Model string, Grain string, Epoch int, Loss double, ValLoss double",
    )
    assert best_epoch(history, []).first().Epoch == 2


@pytest.mark.parametrize(
    "day,week,iso,weekday,monday0,label",
    [
        ("2014-01-01", 1, 1, 4, 2, "2014-01-05"),
        ("2014-01-05", 2, 1, 1, 6, "2014-01-05"),
        ("2016-01-01", 1, 53, 6, 4, "2016-01-03"),
        ("2016-12-31", 53, 52, 7, 5, "2017-01-01"),
        ("2018-12-31", 53, 1, 2, 0, "2019-01-06"),
        ("2000-12-31", 54, 52, 1, 6, "2000-12-31"),
    ],
)
def test_week_conventions(spark, day, week, iso, weekday, monday0, label):
    df = spark.createDataFrame([(day,)], "d string").select(F.col("d").cast("date").alias("d"))
    r = df.select(
        us_week("d").alias("w"), iso_week("d").alias("i"), us_weekday("d").alias("wd"),
        monday_weekday("d").alias("m0"), week_ending_sunday("d").alias("label"),
    ).first()
    assert (r.w, r.i, r.wd, r.m0, r.label) == (week, iso, weekday, monday0, dt.date.fromisoformat(label))
