"""Per-series recurrent forecasters as Spark jobs.

Fitting is a grouped pandas function: the samples of one (series, grain) go to
one Python worker, which trains one model and returns one row holding its
status, its weights and its loss history. Groups are bounded by the calendar
span of a series (a few thousand samples at most), never by the number of
order lines, and the many series train in parallel across the executors.

Model rows are written to a table before anything reads them, so scoring,
history and metrics never train again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.models import recurrent
from tillroll.operators.features import LOOKBACK, ROLLING, WEEKLY, error_metrics, scaler_vectors, to_sales_units
from tillroll.operators.series import join_on_keys
from tillroll.session import ship_library

# Mini-batch size per grain.
BATCH_SIZE = {WEEKLY: 8, ROLLING: 16}
N_FEATURES = 8

HISTORY = T.ArrayType(
    T.StructType(
        [
            T.StructField("Epoch", T.IntegerType()),
            T.StructField("Loss", T.DoubleType()),
            T.StructField("ValLoss", T.DoubleType()),
        ]
    )
)


def _key_fields(samples: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [samples.schema[k] for k in keys]


def model_schema(key_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        key_fields
        + [
            T.StructField("Grain", T.StringType()),
            T.StructField("Model", T.StringType()),
            T.StructField("Status", T.StringType()),
            T.StructField("ParamCount", T.IntegerType()),
            T.StructField("EpochsRun", T.IntegerType()),
            T.StructField("BestEpoch", T.IntegerType()),
            T.StructField("BestValLoss", T.DoubleType()),
            T.StructField("Weights", T.ArrayType(T.DoubleType())),
            T.StructField("History", HISTORY),
        ]
    )


def _tensor(xs) -> np.ndarray:
    if len(xs) == 0:
        return np.zeros((0, 1, N_FEATURES), dtype=np.float32)
    return np.stack([np.stack(list(x)) for x in xs]).astype(np.float32)


def _fit_group(kind: str, keys: Sequence[str], max_epochs: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Date", kind="stable")
        grain = pdf["Grain"].iloc[0]
        key_values = [pdf[k].iloc[0] for k in keys]
        key_values = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else v for v in key_values]
        train = pdf[pdf["Split"] == "train"]
        valid = pdf[pdf["Split"] == "valid"]
        seed = recurrent.stable_seed(kind, grain, *key_values)
        result = recurrent.fit(
            kind,
            _tensor(train["X"].tolist()),
            train["y"].to_numpy(np.float32),
            _tensor(valid["X"].tolist()),
            valid["y"].to_numpy(np.float32),
            BATCH_SIZE.get(grain, 16),
            seed,
            max_epochs=max_epochs,
        )
        ok = result.status == "ok"
        row = {k: v for k, v in zip(keys, key_values)}
        row.update(
            {
                "Grain": grain,
                "Model": kind,
                "Status": result.status,
                "ParamCount": recurrent.param_count(kind, N_FEATURES),
                "EpochsRun": len(result.history) if ok else None,
                "BestEpoch": result.best_epoch if ok else None,
                "BestValLoss": result.best_val_loss if ok else None,
                "Weights": recurrent.flatten(kind, result.params).tolist() if ok else None,
                "History": [
                    {"Epoch": int(e), "Loss": float(lo), "ValLoss": float(v)} for e, lo, v in result.history
                ]
                if ok
                else None,
            }
        )
        return pd.DataFrame([row])

    return run


def fit_models(samples: DataFrame, keys: Sequence[str], kind: str, max_epochs: int = recurrent.MAX_EPOCHS) -> DataFrame:
    """One model row per series and grain, trained on its 'train' samples with
    early stopping on its 'valid' samples. Test samples are not shipped."""
    ship_library(samples.sparkSession)
    used = samples.where(F.col("Split").isin("train", "valid")).select(*keys, "Grain", "Split", "Date", "X", "y")
    schema = model_schema(_key_fields(samples, keys))
    return used.groupBy(*keys, "Grain").applyInPandas(_fit_group(kind, list(keys), max_epochs), schema)


def persist_models(models: DataFrame, path: str) -> DataFrame:
    """Write the model rows once and read them back, so later actions reuse them."""
    models.write.mode("overwrite").parquet(path)
    return models.sparkSession.read.parquet(path)


def model_summary(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    return models.select(*keys, "Grain", "Model", "Status", "ParamCount", "EpochsRun", "BestEpoch", "BestValLoss")


def loss_history(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per epoch of every model that trained to the end."""
    return models.where(F.col("Status") == "ok").select(
        *keys, "Grain", "Model", F.inline("History")
    ).select(*keys, "Grain", "Model", "Epoch", "Loss", "ValLoss")


def best_epoch(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Epoch of the lowest validation loss, the earliest on ties."""
    best = history.groupBy(*keys, "Grain", "Model").agg(F.min(F.struct("ValLoss", "Epoch")).alias("_b"))
    return best.select(*keys, "Grain", "Model", F.col("_b.Epoch").alias("Epoch"), F.col("_b.ValLoss").alias("ValLoss"))


def _predict_group(keys: Sequence[str]):
    def run(samples: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        out = []
        if samples.empty or models.empty:
            return pd.DataFrame(columns=[*keys, "Grain", "Model", "Date", "Z"])
        X = _tensor(samples["X"].tolist())
        for _, m in models.iterrows():
            if m["Status"] != "ok":
                continue
            params = recurrent.unflatten(m["Model"], np.asarray(m["Weights"]), N_FEATURES)
            z = recurrent.predict(m["Model"], params, X)
            part = samples[[*keys, "Grain", "Date"]].copy()
            part["Model"] = m["Model"]
            part["Z"] = z
            out.append(part)
        if not out:
            return pd.DataFrame(columns=[*keys, "Grain", "Model", "Date", "Z"])
        return pd.concat(out, ignore_index=True)[[*keys, "Grain", "Model", "Date", "Z"]]

    return run


def predict_scaled(samples: DataFrame, models: DataFrame, keys: Sequence[str], split: str = "test") -> DataFrame:
    """Scaled one-step forecasts of every 'ok' model for every sample of its
    series and grain in one split. Samples and models meet in a cogroup on the series key, so
    weights travel once per group rather than once per sample."""
    ship_library(samples.sparkSession)
    test = samples.where(F.col("Split") == split).select(*keys, "Grain", "Date", "X", "y")
    ok = models.where(F.col("Status") == "ok").select(*keys, "Grain", "Model", "Status", "Weights")
    schema = T.StructType(
        _key_fields(samples, keys)
        + [
            T.StructField("Grain", T.StringType()),
            T.StructField("Model", T.StringType()),
            T.StructField("Date", T.DateType()),
            T.StructField("Z", T.DoubleType()),
        ]
    )
    return (
        test.groupBy(*keys, "Grain")
        .cogroup(ok.groupBy(*keys, "Grain"))
        .applyInPandas(_predict_group(list(keys)), schema)
    )


def predict_one_step(
    samples: DataFrame,
    models: DataFrame,
    scaler: DataFrame,
    sales: DataFrame,
    keys: Sequence[str],
    split: str = "test",
) -> DataFrame:
    """Forecasts of the samples of a split in sales units beside the actual ``sales`` of their rows."""
    return beside_actual(predict_scaled(samples, models, keys, split), scaler, sales, keys)


def beside_actual(
    scaled: DataFrame, scaler: DataFrame, sales: DataFrame, keys: Sequence[str], more: Sequence[str] = ()
) -> DataFrame:
    """Scaled forecasts (``Z``) in sales units beside the actual ``sales`` of their rows."""
    vectors = scaler_vectors(scaler, keys).select(*keys, "Grain", "SalesMean", "SalesScale")
    paired = join_on_keys(scaled, sales, keys, on=["Grain", "Date"])
    paired = join_on_keys(paired, vectors, keys, on=["Grain"])
    return paired.select(
        *keys,
        "Grain",
        "Model",
        *more,
        "Date",
        F.col("Sales").alias("Actual"),
        to_sales_units(F.col("Z"), F.col("SalesMean"), F.col("SalesScale")).alias("Predicted"),
    )


def forecast_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    out = error_metrics(predictions, [*keys, "Grain", "Model"])
    return out.select(*keys, "Grain", "Model", "Samples", "MSE", "RMSE", "MAE")


# Tie order of the study's comparison.
MODEL_ORDER = [(recurrent.LSTM, WEEKLY), (recurrent.GRU, WEEKLY), (recurrent.LSTM, ROLLING), (recurrent.GRU, ROLLING)]


def best_model(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The lowest test MSE over all four models of a series, ties to the
    earliest in the study's order."""
    ordinal = F.lit(None).cast("int")
    for i, (m, g) in reversed(list(enumerate(MODEL_ORDER))):
        ordinal = F.when((F.col("Model") == m) & (F.col("Grain") == g), F.lit(i)).otherwise(ordinal)
    ranked = metrics.withColumn("_o", ordinal).withColumn("Winner", F.concat_ws(" ", "Model", "Grain"))
    best = ranked.groupBy(*keys).agg(F.min(F.struct("MSE", "_o", "Winner")).alias("_b"))
    return best.select(*keys, F.col("_b.Winner").alias("Winner"), F.col("_b.MSE").alias("MSE"))


__all__ = [
    "LOOKBACK",
    "best_epoch",
    "best_model",
    "fit_models",
    "forecast_metrics",
    "loss_history",
    "model_summary",
    "persist_models",
    "predict_one_step",
]
