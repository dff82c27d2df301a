"""The recurrent forecasters: gradients, shapes, seeding, learning, and the
per-series fitting laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tillroll.models import recurrent as R
from tillroll.models.forecast import N_FEATURES, fit_models, loss_history, predict_one_step, predict_scaled
from tillroll.operators import features


@pytest.mark.parametrize("kind,count", [(R.LSTM, 1617), (R.GRU, 1265)])
def test_parameter_counts(kind, count):
    assert R.param_count(kind, 8) == count
    assert len(R.flatten(kind, R.init_params(kind, 8, 1))) == count


@pytest.mark.parametrize("kind", [R.LSTM, R.GRU])
def test_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(0)
    X, y = rng.normal(size=(4, 5, 8)), rng.normal(size=4)
    p = R.init_params(kind, 8, 7)
    for k in p:
        p[k] = p[k] + rng.normal(scale=0.1, size=p[k].shape)
    _, grads = R.loss_and_grads(kind, p, X, y)
    for k in p:
        for idx in list(np.ndindex(p[k].shape))[:25]:
            old = p[k][idx]
            p[k][idx] = old + 1e-6
            up = R.mse(kind, p, X, y)
            p[k][idx] = old - 1e-6
            down = R.mse(kind, p, X, y)
            p[k][idx] = old
            numeric = (up - down) / 2e-6
            assert abs(numeric - grads[k][idx]) <= 1e-4 * max(1.0, abs(numeric))


@pytest.mark.parametrize("kind", [R.LSTM, R.GRU])
def test_round_trip_of_flat_weights(kind):
    p = R.init_params(kind, 8, 3)
    q = R.unflatten(kind, R.flatten(kind, p), 8)
    assert all(np.array_equal(p[k], q[k]) for k in p)


def _sine_samples(n, lookback, phase=0.0):
    t = np.arange(n + lookback) * 0.4 + phase
    wave = np.sin(t)
    X = np.stack([np.repeat(wave[i : i + lookback, None], 8, axis=1) for i in range(n)])
    return X.astype(np.float32), wave[lookback:].astype(np.float32)


@pytest.mark.parametrize("kind", [R.LSTM, R.GRU])
def test_a_sine_wave_beats_the_mean(kind):
    Xt, yt = _sine_samples(160, 8)
    Xv, yv = _sine_samples(40, 8, phase=3.0)
    result = R.fit(kind, Xt, yt, Xv, yv, batch_size=8, seed=5, max_epochs=60)
    assert result.status == "ok"
    assert result.best_val_loss < 0.5 * float(np.var(yv))


def test_same_seed_same_weights():
    Xt, yt = _sine_samples(40, 8)
    Xv, yv = _sine_samples(10, 8, phase=1.0)
    a = R.fit(R.GRU, Xt, yt, Xv, yv, 8, seed=11, max_epochs=5)
    b = R.fit(R.GRU, Xt, yt, Xv, yv, 8, seed=11, max_epochs=5)
    assert np.array_equal(R.flatten(R.GRU, a.params), R.flatten(R.GRU, b.params))
    assert R.stable_seed("GRU", "weekly", "East", None) == R.stable_seed("GRU", "weekly", "East", None)


def test_early_stopping_law():
    Xt, yt = _sine_samples(60, 8)
    Xv, yv = _sine_samples(20, 8, phase=2.0)
    r = R.fit(R.LSTM, Xt, yt, Xv, yv, 8, seed=2, max_epochs=100)
    epochs = len(r.history)
    assert 1 <= r.best_epoch <= epochs <= 100
    assert epochs == r.best_epoch + 10 or epochs == 100
    vals = [v for _, _, v in r.history]
    assert vals.index(min(vals)) + 1 == r.best_epoch


def test_too_short_when_a_split_has_no_sample():
    Xt, yt = _sine_samples(10, 8)
    empty = np.zeros((0, 8, 8), dtype=np.float32)
    assert R.fit(R.LSTM, Xt, yt, empty, np.zeros(0, np.float32), 8, seed=1).status == "too_short"


def test_fit_and_predict_per_series_in_spark(spark):
    rows = []
    for region, phase in (("East", 0.0), ("West", 1.5)):
        for split, n, offset in (("train", 40, 0), ("valid", 12, 100), ("test", 6, 200)):
            X, y = _sine_samples(n, 8, phase + offset * 0.4)
            for i in range(n):
                day = dt.date(2015, 1, 1) + dt.timedelta(days=offset + i)
                rows.append((region, "weekly", split, day, X[i].tolist(), float(y[i])))
    rows.append(("North", "weekly", "train", dt.date(2015, 1, 1), _sine_samples(1, 8)[0][0].tolist(), 0.0))
    samples = spark.createDataFrame(
        rows, "Region string, Grain string, Split string, Date date, X array<array<float>>, y float"
    )
    models = fit_models(samples, ["Region"], R.GRU, max_epochs=3).cache()
    status = {r.Region: r.Status for r in models.collect()}
    assert status == {"East": "ok", "West": "ok", "North": "too_short"}
    assert loss_history(models, ["Region"]).count() == 6
    preds = predict_scaled(samples, models, ["Region"]).collect()
    assert len(preds) == 12 and all(np.isfinite(p.Z) for p in preds)


def test_weeks_without_sales_have_an_actual_of_exactly_zero(spark):
    rng = np.random.default_rng(5)
    day = dt.date(2015, 1, 4)
    rows = [
        ("North", "weekly", split, day + dt.timedelta(weeks=i), [0.0 if i % 5 == 0 else float(rng.uniform(100, 900)), *rng.random(N_FEATURES - 1).tolist()])
        for i, split in enumerate(["train"] * 40 + ["valid"] * 15 + ["test"] * 20)
    ]
    raw = spark.createDataFrame(rows, "Region string, Grain string, Split string, Date date, Raw array<double>")
    scaler = features.fit_scaler(raw, ["Region"])
    samples = features.lookback_windows(features.standardize(raw, scaler, ["Region"]), ["Region"]).cache()
    models = fit_models(samples, ["Region"], R.GRU, max_epochs=1)
    found = predict_one_step(samples, models, scaler, features.unscaled_sales(raw, ["Region"]), ["Region"]).collect()
    sales = {r[3]: r[4][0] for r in rows}
    assert found and all(r.Actual == sales[r.Date] for r in found)
    assert any(r.Actual == 0 for r in found)
