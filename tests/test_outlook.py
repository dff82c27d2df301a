"""Forecasts that feed on themselves, ranges, and comparisons of forecasters."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tillroll.models import outlook, recurrent
from tillroll.models.forecast import N_FEATURES
from tillroll.plans import outlook as jobs
from tillroll.plans.study import Forecasts


@pytest.fixture(scope="module")
def fitted(spark, tables_dir):
    """One training run that all jobs of this file share."""
    return Forecasts(spark, tables_dir)


@pytest.fixture()
def reused(fitted, monkeypatch):
    monkeypatch.setattr(jobs, "Forecasts", lambda spark, folder: fitted)
    return fitted


def test_each_forecast_becomes_input_for_the_next():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(12, N_FEATURES)).astype(np.float32)
    params = recurrent.init_params(recurrent.GRU, N_FEATURES, 3)
    found = outlook.roll_forward(recurrent.GRU, params, rows, np.arange(4, 12), 5)
    for i, start in enumerate(range(4, 12)):
        window = rows[start - 4 : start + 1]
        usual = window.mean(axis=0)
        for step in range(5):
            if start + step + 1 >= 12:
                assert np.isnan(found[i, step:]).all()
                break
            value = recurrent.predict(recurrent.GRU, params, window[None])[0]
            assert found[i, step] == pytest.approx(value, abs=1e-5)
            following = np.concatenate([[value], usual[1:4], rows[start + step + 1, 4:]]).astype(np.float32)
            window = np.vstack([window[1:], following])


def test_one_step_ahead_equals_the_study(spark, tables_dir, reused):
    found = {tuple(r[:5]): r[5:] for r in jobs.forecast_errors_by_horizon_job(spark, tables_dir).collect()}
    study = {tuple(r[:4]): r[4:] for r in reused.metrics.collect()}
    assert {k[:4] for k in found} == set(study)
    for key, (samples, *errors) in study.items():
        assert found[*key, 1][0] == samples and found[*key, 1][1:] == pytest.approx(errors, rel=1e-4)
    for (*_, horizon), (samples, mse, rmse, mae) in found.items():
        assert samples >= 1 and mae <= rmse * (1 + 1e-9)
    for (*series, horizon), row in found.items():
        assert row[0] == found[*series, 1][0] - horizon + 1


def test_eight_weeks_for_every_series(spark, tables_dir, reused):
    rows = jobs.forecast_next_weeks_job(spark, tables_dir).collect()
    weekly = reused.metrics.where("Grain = 'weekly'").collect()
    sundays = [dt.date(2019, 1, 6) + dt.timedelta(weeks=k) for k in range(8)]
    assert sorted(((r.Region or "", r.Category or "", r.Date) for r in rows)) == sorted(
        {(r.Region or "", r.Category or "", day) for r in weekly for day in sundays}
    )
    assert all(math.isfinite(r.Predicted) for r in rows)
    lowest = {}
    for r in sorted(weekly, key=lambda r: (r.MSE, r.Model != "LSTM")):
        lowest.setdefault((r.Region, r.Category), r.Model)
    assert all(lowest[r.Region, r.Category] == r.Model for r in rows)


def test_half_widths_leave_room_for_one_more_error(spark):
    errors = spark.createDataFrame([("a", "weekly", "GRU", float(e), 0.0) for e in range(9, 0, -1)], "k string, Grain string, Model string, Actual double, Predicted double")
    models = spark.createDataFrame([("a", "weekly", "GRU", "ok"), ("b", "weekly", "GRU", "ok")], "k string, Grain string, Model string, Status string")
    found = outlook.half_widths(errors, models, ["k"]).collect()
    assert sorted((r.k, r.LevelPercent, r.ValidSamples, r.HalfWidth) for r in found if r.k == "a") == [("a", 50, 9, 5.0), ("a", 80, 9, 8.0), ("a", 95, 9, None)]
    assert {(r.ValidSamples, r.HalfWidth) for r in found if r.k == "b"} == {(0, None)}


def test_coverage_rises_with_the_level(spark, tables_dir, reused):
    found = {}
    for r in jobs.forecast_intervals_job(spark, tables_dir).collect():
        found.setdefault((r.Region, r.Category, r.Grain, r.Model), []).append(r)
    assert len(found) == reused.models.where("Status = 'ok'").count()
    for rows in found.values():
        widths = [(r.HalfWidth, r.Coverage) for r in sorted(rows, key=lambda r: r.LevelPercent) if r.HalfWidth is not None]
        assert widths == sorted(widths) and len(rows) == 3


def test_chance_and_real_differences_of_forecasters():
    assert outlook.loss_difference(np.array([2.0, 0, 2, 0]), 1) == pytest.approx((1, 4, 0.000063), abs=1e-6)
    assert outlook.loss_difference(np.full(5, 0.1), 3)[1:] == (None, None)
    rng = np.random.default_rng(5)
    chance = [outlook.loss_difference(rng.normal(size=400), 8)[2] for _ in range(300)]
    assert 0.01 < np.mean(np.array(chance) < 0.05) < 0.12
    assert outlook.loss_difference(rng.normal(size=400) + 1, 8)[2] < 1e-6


def test_mean_difference_is_that_of_the_errors(spark, tables_dir, reused):
    mse = {(r.Region, r.Category, r.Grain, r.Model): r.MSE for r in reused.metrics.collect()}
    rows = jobs.forecast_winner_test_job(spark, tables_dir).collect()
    both = [r for r in rows if r.ModelB != outlook.PREVIOUS_VALUE]
    assert both and len(rows) == 3 * len(both)
    for r in both:
        a, b = (mse[r.Region, r.Category, r.Grain, m] for m in (r.ModelA, r.ModelB))
        assert r.MeanDiff == pytest.approx(a - b, rel=1e-6, abs=1e-6 * a)


def test_ties_and_missing_ratios_share_a_rank(spark):
    best = spark.createDataFrame([("r", c, "GRU weekly", mse) for c, mse in [("a", 4.0), ("b", 4.0), ("c", 9.0), ("d", 1.0), ("e", 1.0)]], "Region string, Category string, Winner string, MSE double")
    naive = spark.createDataFrame([("r", c, g, e) for c, e in [("a", 4.0), ("b", 4.0), ("c", 4.0), ("d", 0.0), ("e", 0.0)] for g in ("weekly", "rolling")], "Region string, Category string, Grain string, RMSE double")
    rows = outlook.rank_against_naive(best, naive, ["Region", "Category"], "Region").collect()
    assert {r.Category: (r.RmseRatio, r.Rank) for r in rows} == {"a": (0.5, 1), "b": (0.5, 1), "c": (0.75, 3), "d": (None, 4), "e": (None, 4)}
    assert rows[0].asDict().keys() == {"Region", "Category", "Winner", "ModelRMSE", "NaiveRMSE", "RmseRatio", "Rank"}
