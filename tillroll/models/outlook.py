"""What the fitted forecasters say beyond the next step: forecasts that feed on themselves, ranges
around forecasts, and whether one forecaster is better than another.

All of it works on one series at a time, whose length is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.models import recurrent
from tillroll.models.forecast import N_FEATURES
from tillroll.operators.features import (
    FEATURES,
    LOOKBACK,
    WEEKLY,
    error_metrics,
    scaler_vectors,
    standardize,
    to_sales_units,
    weekly_features,
)
from tillroll.operators.series import SUMMED, join_on_keys
from tillroll.schemas import MEASURES
from tillroll.session import ship_library

LEVELS = (50, 80, 95)
PREVIOUS_VALUE = "previous_value"


def roll_forward(kind: str, params: dict, rows: np.ndarray, starts: np.ndarray, lookback: int) -> np.ndarray:
    """Scaled forecasts of 1 to ``lookback`` rows after each of ``starts``, NaN past the last row.

    ``rows`` are the scaled features of a series in date order. A forecast stands in for the Sales of
    its row; the other measures go on at their mean over the rows before the start, and the date
    encodings are those of the row. All starts move forward together."""
    window = np.stack([rows[s - lookback + 1 : s + 1] for s in starts]) if len(starts) else np.zeros((0, lookback, rows.shape[1]))
    window = window.astype(np.float32)
    usual = window.mean(axis=1)
    out = np.full((len(starts), lookback), np.nan)
    for step in range(lookback):
        ahead = starts + step + 1
        alive = ahead < len(rows)
        if not alive.any():
            break
        out[alive, step] = recurrent.predict(kind, params, window[alive])
        following = usual.copy()
        following[alive, len(MEASURES) :] = rows[ahead[alive], len(MEASURES) :]
        following[:, 0] = np.nan_to_num(out[:, step])
        window = np.concatenate([window[:, 1:], following[:, None]], axis=1)
    return out


def forecasts_ahead(scaled: DataFrame, models: DataFrame, keys: Sequence[str], first_only: bool = False) -> DataFrame:
    """``keys, Grain, Model, Horizon, Date, Z``: every 'ok' model's scaled forecasts of each row of
    ``scaled`` (keys, Grain, Date, Features) from all rows up to a lookback before it, or with
    ``first_only`` from the earliest row that has a whole lookback."""
    ship_library(scaled.sparkSession)
    keys = list(keys)
    columns = [*keys, "Grain", "Model", "Horizon", "Date", "Z"]

    def run(rows: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows):
            rows = rows.sort_values("Date", kind="stable", ignore_index=True)
            lookback = LOOKBACK[rows["Grain"].iloc[0]]
            values = np.stack(rows["Features"].tolist())
            starts = np.arange(lookback - 1, len(rows))[: 1 if first_only else None]
            for _, model in fitted.iterrows():
                params = recurrent.unflatten(model["Model"], np.asarray(model["Weights"]), N_FEATURES)
                z = roll_forward(model["Model"], params, values, starts, lookback)
                at, step = np.nonzero(~np.isnan(z))
                part = rows[[*keys, "Grain", "Date"]].iloc[starts[at] + step + 1].copy()
                out.append(part.assign(Model=model["Model"], Horizon=step.astype(np.int32) + 1, Z=z[at, step]))
        return pd.concat(out, ignore_index=True)[columns] if out else pd.DataFrame(columns=columns)

    ok = models.where(F.col("Status") == "ok").select(*keys, "Grain", "Model", "Weights")
    kinds = {"Grain": "string", "Model": "string", "Horizon": "integer", "Date": "date", "Z": "double"}
    schema = T.StructType([scaled.schema[k] for k in keys])
    for name, kind in kinds.items():
        schema.add(name, kind)
    rows = scaled.select(*keys, "Grain", "Date", "Features")
    return rows.groupBy(*keys, "Grain").cogroup(ok.groupBy(*keys, "Grain")).applyInPandas(run, schema)


def errors_by_horizon(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Errors of forecasts beside actual sales for each number of steps ahead."""
    by = [*keys, "Grain", "Model", "Horizon"]
    return error_metrics(forecasts, by).select(*by, "Samples", "MSE", "RMSE", "MAE")


def better_weekly_model(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, Model`` with the lower weekly test error, LSTM if both are equal."""
    order = F.struct("MSE", F.when(F.col("Model") == recurrent.LSTM, 0).otherwise(1))
    return metrics.where(F.col("Grain") == WEEKLY).groupBy(*keys).agg(F.min_by("Model", order).alias("Model"))


def weeks_around(weekly: DataFrame, series: DataFrame, keys: Sequence[str], last_week: str) -> DataFrame:
    """The rows that a forecast of the weeks after ``last_week`` (a Sunday) needs, for every one of
    ``series``: as many weeks up to it as the models look back, zero where there were no sales,
    and as many after it, all zero."""
    n = LOOKBACK[WEEKLY]
    last = dt.date.fromisoformat(last_week)
    weeks = F.explode(F.array(*(F.lit(last + dt.timedelta(weeks=k)) for k in range(1 - n, n + 1))))
    known = weekly.where(F.col("Date") <= F.lit(last))
    joined = join_on_keys(series.select(*keys, weeks.alias("Date")), known, keys, on=["Date"], how="left")
    return joined.select(*keys, "Date", *(F.coalesce(m, F.lit(0)).cast(t).alias(m) for m, t in SUMMED.items()))


def forecast_weeks(weekly: DataFrame, models: DataFrame, metrics: DataFrame, scaler: DataFrame, keys: Sequence[str], last_week: str) -> DataFrame:
    """``keys, Date, Model, Predicted`` for the weeks after ``last_week``, by the better weekly
    model of every series that has one."""
    best = better_weekly_model(metrics, keys)
    rows = weekly_features(weeks_around(weekly, best, keys, last_week), keys)
    raw = F.array(*(F.col(c).cast("double") for c in FEATURES[WEEKLY]))
    rows = rows.select(*keys, F.lit(WEEKLY).alias("Grain"), F.lit("next").alias("Split"), "Date", raw.alias("Raw"))
    chosen = join_on_keys(models.where(F.col("Grain") == WEEKLY), best, keys, on=["Model"])
    ahead = forecasts_ahead(standardize(rows, scaler, keys), chosen, keys, first_only=True)
    vectors = scaler_vectors(scaler, keys).select(*keys, "Grain", "SalesMean", "SalesScale")
    joined = join_on_keys(ahead, vectors, keys, on=["Grain"])
    return joined.select(*keys, "Date", "Model", to_sales_units(F.col("Z"), F.col("SalesMean"), F.col("SalesScale")).alias("Predicted"))


def half_widths(valid: DataFrame, models: DataFrame, keys: Sequence[str], levels: Sequence[int] = LEVELS) -> DataFrame:
    """``keys, Grain, Model, LevelPercent, ValidSamples, HalfWidth`` of every 'ok' model.

    A range of that half width around a forecast holds new sales in at least that share of cases if
    they are like the validation split: it is the validation error of the rank that leaves room
    for one more, and null if there are too few errors."""
    by = [*keys, "Grain", "Model"]
    errors = valid.groupBy(*by).agg(F.sort_array(F.collect_list(F.abs(F.col("Predicted") - F.col("Actual")))).alias("_errors"))
    every = models.where(F.col("Status") == "ok").select(*by)
    joined = join_on_keys(every, errors, keys, on=["Grain", "Model"], how="left")
    counted = joined.withColumn("_errors", F.coalesce("_errors", F.array().cast("array<double>"))).withColumn("_n", F.size("_errors"))
    wide = counted.select(*by, "_errors", "_n", F.explode(F.array(*map(F.lit, levels))).alias("LevelPercent"))
    rank = F.floor((F.col("LevelPercent") * (F.col("_n") + 1) + 99) / 100).cast("int")
    return wide.select(*by, "LevelPercent", F.col("_n").cast("long").alias("ValidSamples"), F.get("_errors", rank - 1).alias("HalfWidth"))


def forecast_ranges(test: DataFrame, widths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every test forecast with its range at every level; without a half width the range is null."""
    joined = join_on_keys(test, widths.drop("ValidSamples"), keys, on=["Grain", "Model"])
    return joined.select(
        *keys, "Grain", "Model", "Date", "Actual", "Predicted", "LevelPercent",
        (F.col("Predicted") - F.col("HalfWidth")).alias("Low"),
        (F.col("Predicted") + F.col("HalfWidth")).alias("High"),
    )


def coverage(ranges: DataFrame, widths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many of the test forecasts' ranges hold the actual sales."""
    inside = F.col("Actual").between(F.col("Low"), F.col("High")).cast("double")
    by = [*keys, "Grain", "Model", "LevelPercent"]
    held = ranges.groupBy(*by).agg(F.count("*").alias("TestSamples"), F.avg(inside).alias("Coverage"))
    joined = join_on_keys(widths, held, keys, on=["Grain", "Model", "LevelPercent"], how="left")
    return joined.select(*by, "ValidSamples", "HalfWidth", F.coalesce("TestSamples", F.lit(0)).cast("long").alias("TestSamples"), "Coverage")


def loss_difference(difference: np.ndarray, lags: int) -> tuple[float, float | None, float | None]:
    """Mean of the differences of two squared errors in date order, its distance from zero in standard
    errors that allow for correlation over ``lags`` steps, and how likely chance alone makes one as
    large. The last two are None if the differences don't vary."""
    n, mean = len(difference), float(np.mean(difference))
    rest = difference - mean
    variance = sum((1 if k == 0 else 2) * (1 - k / (lags + 1)) * float(rest[k:] @ rest[: n - k]) / n for k in range(min(lags + 1, n)))
    if np.ptp(difference) == 0 or variance <= 0:
        return mean, None, None
    statistic = mean / math.sqrt(variance / n)
    return mean, statistic, math.erfc(abs(statistic) / math.sqrt(2))


def compare_forecasters(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each series, grain and two forecasters that both have test ``forecasts``: whether
    the first one's squared errors are really smaller (``MeanDiff`` below 0) or only by chance."""
    ship_library(forecasts.sparkSession)
    keys = list(keys)
    order = [recurrent.LSTM, recurrent.GRU, PREVIOUS_VALUE]
    result = [*keys, "Grain", "ModelA", "ModelB", "Samples", "MeanDiff", "Statistic", "PValue"]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        grain = rows["Grain"].iloc[0]
        squared = rows.assign(e=(rows["Predicted"] - rows["Actual"]) ** 2).pivot(index="Date", columns="Model", values="e").sort_index()
        held = [m for m in order if m in squared]
        out = []
        for i, a in enumerate(held):
            for b in held[i + 1 :]:
                both = (squared[a] - squared[b]).dropna().to_numpy()
                if len(both):
                    out.append([*(rows[k].iloc[0] for k in keys), grain, a, b, len(both), *loss_difference(both, LOOKBACK[grain])])
        return pd.DataFrame(out, columns=result)

    schema = T.StructType([forecasts.schema[k] for k in keys])
    kinds = ["string", "string", "string", "long", "double", "double", "double"]
    for name, kind in zip(result[len(keys) :], kinds):
        schema.add(name, kind)
    return forecasts.groupBy(*keys, "Grain").applyInPandas(run, schema)


def rank_against_naive(best: DataFrame, naive: DataFrame, keys: Sequence[str], within: str) -> DataFrame:
    """``best`` models (keys, Winner, MSE) beside the ``naive`` forecast of the same grain, ranked
    ``within`` one of the keys by how far they beat it."""
    winners = best.withColumn("Grain", F.element_at(F.split("Winner", " "), -1)).withColumn("ModelRMSE", F.sqrt("MSE")).drop("MSE")
    joined = join_on_keys(winners, naive.select(*keys, "Grain", F.col("RMSE").alias("NaiveRMSE")), keys, on=["Grain"], how="left")
    ratio = F.when(F.col("NaiveRMSE") != 0, F.col("ModelRMSE") / F.col("NaiveRMSE"))
    order = Window.partitionBy(within).orderBy(F.col("RmseRatio").asc_nulls_last())
    ranked = joined.withColumn("RmseRatio", ratio).withColumn("Rank", F.rank().over(order))
    return ranked.select(*keys, "Winner", "ModelRMSE", "NaiveRMSE", "RmseRatio", "Rank")
