"""Model inputs: cyclical encodings, the chronological split, training-only
scaling, lookback windows, and error metrics in sales units.

Rows are ``keys + [Grain, ...]``. ``Grain`` is ``weekly`` (weekly sums) or
``rolling`` (seven-day means). The eight features of a grain are its four
measures followed by its four encodings, always in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cyclical import cyclical_pair
from tillroll.functions.dates import iso_week, monday_weekday
from tillroll.operators.series import join_on_keys
from tillroll.schemas import MEASURES

WEEKLY = "weekly"
ROLLING = "rolling"
ENCODINGS = {
    WEEKLY: ["WoY_X", "WoY_Y", "Month_X", "Month_Y"],
    ROLLING: ["DoW_X", "DoW_Y", "DoY_X", "DoY_Y"],
}
FEATURES = {grain: MEASURES + enc for grain, enc in ENCODINGS.items()}
# Samples look back 8 weeks or 14 days.
LOOKBACK = {WEEKLY: 8, ROLLING: 14}
# First day of the validation split and of the test split.
VALID_FROM = "2016-01-01"
TEST_FROM = "2017-01-01"


def weekly_features(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measures as doubles plus sin/cos of ISO week / 52 and month / 12 of the Sunday label."""
    woy_x, woy_y = cyclical_pair(iso_week("Date"), 52)
    mon_x, mon_y = cyclical_pair(F.month("Date"), 12)
    return weekly.select(
        *keys,
        "Date",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        woy_x.alias("WoY_X"),
        woy_y.alias("WoY_Y"),
        mon_x.alias("Month_X"),
        mon_y.alias("Month_Y"),
    )


def daily_features(rolling: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measures plus sin/cos of weekday / 7 (Monday = 0) and day of year / 365."""
    dow_x, dow_y = cyclical_pair(monday_weekday("Date"), 7)
    doy_x, doy_y = cyclical_pair(F.dayofyear("Date"), 365)
    return rolling.select(
        *keys,
        "Date",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        dow_x.alias("DoW_X"),
        dow_y.alias("DoW_Y"),
        doy_x.alias("DoY_X"),
        doy_y.alias("DoY_Y"),
    )


def split_label(date_col: str = "Date", valid_from: str = VALID_FROM, test_from: str = TEST_FROM):
    d = F.col(date_col)
    return (
        F.when(d < F.lit(valid_from).cast("date"), F.lit("train"))
        .when(d < F.lit(test_from).cast("date"), F.lit("valid"))
        .otherwise(F.lit("test"))
    )


def feature_rows(weekly_feat: DataFrame, daily_feat: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Both grains in one frame: ``keys, Grain, Date, Split, Raw`` where ``Raw``
    is the grain's eight features as ``array<double>``."""
    frames = []
    for grain, df in ((WEEKLY, weekly_feat), (ROLLING, daily_feat)):
        frames.append(
            df.select(
                *keys,
                F.lit(grain).alias("Grain"),
                "Date",
                split_label().alias("Split"),
                F.array(*[F.col(c).cast("double") for c in FEATURES[grain]]).alias("Raw"),
            )
        )
    return frames[0].unionByName(frames[1])


def split_by_time(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*keys, "Grain", "Date", "Split")


def split_extent(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "Grain", "Split").agg(
        F.count(F.lit(1)).cast("bigint").alias("Rows"),
        F.min("Date").alias("FirstDate"),
        F.max("Date").alias("LastDate"),
    )


def fit_scaler(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and population std (1 where it is 0) of each feature over training rows.

    One row per series, grain and feature: ``Feature, Ordinal, Mean, Scale``.
    """
    train = rows.where(F.col("Split") == "train")
    names = F.when(F.col("Grain") == WEEKLY, F.array(*[F.lit(c) for c in FEATURES[WEEKLY]])).otherwise(
        F.array(*[F.lit(c) for c in FEATURES[ROLLING]])
    )
    long = train.select(
        *keys, "Grain", F.posexplode("Raw").alias("Ordinal", "Value"), names.alias("_names")
    ).withColumn("Feature", F.col("_names")[F.col("Ordinal")])
    stats = long.groupBy(*keys, "Grain", "Ordinal", "Feature").agg(
        F.avg("Value").alias("Mean"), F.stddev_pop("Value").alias("_std")
    )
    return stats.select(
        *keys,
        "Grain",
        "Feature",
        F.col("Ordinal").cast("int"),
        "Mean",
        F.when(F.col("_std") == 0, F.lit(1.0)).otherwise(F.col("_std")).alias("Scale"),
    )


def scaler_vectors(scaler: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series and grain with ``Means`` and ``Scales`` as arrays in
    feature order (and the Sales statistics as ``SalesMean, SalesScale``)."""
    packed = scaler.groupBy(*keys, "Grain").agg(
        F.sort_array(F.collect_list(F.struct("Ordinal", "Mean", "Scale"))).alias("_s")
    )
    return packed.select(
        *keys,
        "Grain",
        F.transform("_s", lambda s: s["Mean"]).alias("Means"),
        F.transform("_s", lambda s: s["Scale"]).alias("Scales"),
        F.col("_s")[0]["Mean"].alias("SalesMean"),
        F.col("_s")[0]["Scale"].alias("SalesScale"),
    )


def standardize(rows: DataFrame, scaler: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(value - Mean) / Scale`` of every feature of every split.

    The statistics have one row per series and grain and are joined on the
    null-safe keys.
    """
    vectors = scaler_vectors(scaler, keys)
    joined = join_on_keys(rows, vectors, keys, on=["Grain"])
    features = F.zip_with(
        F.zip_with("Raw", "Means", lambda v, m: v - m), "Scales", lambda d, s: d / s
    )
    return joined.select(*keys, "Grain", "Split", "Date", features.alias("Features"))


def unscaled_sales(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``Sales`` of every feature row as it was before scaling."""
    return rows.select(*keys, "Grain", "Date", F.col("Raw")[0].alias("Sales"))


def lookback_windows(scaled: DataFrame, keys: Sequence[str], lookback: dict[str, int] = LOOKBACK) -> DataFrame:
    """Samples: the previous L feature rows (oldest first, float) and this row's scaled Sales.

    Windows run within one series, grain and split, in date order, so they
    never cross a split. A window partition is one split of one series.
    """
    w = Window.partitionBy(*keys, "Grain", "Split").orderBy("Date")
    frames = []
    for grain, n in lookback.items():
        as_float = F.transform("Features", lambda x: x.cast("float"))
        history = F.collect_list(as_float).over(w.rowsBetween(-n, -1))
        frames.append(
            scaled.where(F.col("Grain") == grain)
            .select(*keys, "Grain", "Split", "Date", history.alias("X"), F.col("Features")[0].cast("float").alias("y"))
            .where(F.size("X") == n)
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def to_sales_units(z, stats_mean, stats_scale):
    """``z * Scale + Mean`` in double precision."""
    return z.cast("double") * stats_scale + stats_mean


def error_metrics(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Samples, MSE, RMSE and MAE of ``Predicted`` against ``Actual``."""
    err = F.col("Predicted") - F.col("Actual")
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("Samples"),
        F.avg(err * err).alias("MSE"),
        F.avg(F.abs(err)).alias("MAE"),
    ).select(*by, "Samples", "MSE", F.sqrt("MSE").alias("RMSE"), "MAE")


def naive_forecast(samples: DataFrame, scaler: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Previous-value forecast of every test sample, in sales units: the scaled
    Sales of the last row of X against y."""
    vectors = scaler_vectors(scaler, keys)
    test = samples.where(F.col("Split") == "test")
    joined = join_on_keys(test, vectors, keys, on=["Grain"])
    return joined.select(
        *keys,
        "Grain",
        F.lit("previous_value").alias("Model"),
        "Date",
        to_sales_units(F.col("y"), F.col("SalesMean"), F.col("SalesScale")).alias("Actual"),
        to_sales_units(F.element_at("X", -1)[0], F.col("SalesMean"), F.col("SalesScale")).alias("Predicted"),
    )


def naive_forecast_metrics(samples: DataFrame, scaler: DataFrame, keys: Sequence[str]) -> DataFrame:
    pairs = naive_forecast(samples, scaler, keys)
    out = error_metrics(pairs, [*keys, "Grain", "Model"])
    return out.select(*keys, "Grain", "Model", "Samples", "MSE", "RMSE", "MAE")
