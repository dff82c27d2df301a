"""Regular sales series: daily totals, gap filling, weekly sums, seven-day means,
and the descriptive statistics of the study.

Every function takes ``keys``, the columns that name a series (such as
``["Region", "Category"]``); ``keys=[]`` gives one company-wide series. Key
values compare exactly and a null key value is a series of its own, so every
join on keys is null-safe.

After :func:`daily_sales` there is at most one row per series and calendar day,
so a window partitioned by the series key holds at most a few thousand rows
however many order lines feed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import monday_weekday, short_day_name, week_ending_sunday
from tillroll.schemas import MEASURES, SERIES_MONEY

SUMMED = {"Sales": SERIES_MONEY, "Profit": SERIES_MONEY, "Quantity": "bigint", "OrderCount": "bigint"}


def keys_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column | None:
    """``left.k <=> right.k`` for every key (None when there are no keys)."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join on the series keys (null-safe) plus the plain columns ``on``.

    Returns the left columns and the right's other columns, with one copy of
    every key.
    """
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys or c in on else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"__r_{k}"])
    for c in on:
        cond = cond & (left[c] == r[f"__r_{c}"])
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{c}" for c in list(keys) + list(on)])


def daily_sales(study: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of sales, profit and units and the number of distinct orders per
    series and order date.

    ``study`` has ``Date, order_id, sales, profit, quantity`` and the key
    columns. Sums ignore nulls and are 0 when every value is null. The
    aggregation is partial on the map side, so a hot key (one customer holding
    a large share of the lines) is combined before the shuffle.
    """
    return study.groupBy(*keys, "Date").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast(SERIES_MONEY).alias("Sales"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast(SERIES_MONEY).alias("Profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("Quantity"),
        F.countDistinct("order_id").cast("bigint").alias("OrderCount"),
    )


def fill_daily_gaps(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every day from each series' first to its last date; added days are all zeros."""
    bounds = daily.groupBy(*keys).agg(F.min("Date").alias("_lo"), F.max("Date").alias("_hi"))
    days = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("Date"))
    joined = join_on_keys(days, daily, keys, on=["Date"], how="left")
    return joined.select(
        *keys,
        "Date",
        *[F.coalesce(F.col(m), F.lit(0).cast(t)).cast(t).alias(m) for m, t in SUMMED.items()],
    )


def weekly_sales(dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums over Monday-to-Sunday weeks, labelled by the Sunday that ends them."""
    return dense.groupBy(*keys, week_ending_sunday("Date").alias("Date")).agg(
        *[F.sum(m).cast(t).alias(m) for m, t in SUMMED.items()]
    )


def rolling_sales(dense: DataFrame, keys: Sequence[str], days: int = 7) -> DataFrame:
    """Trailing mean over this day and the ``days - 1`` before it, as doubles.

    The input is gap-filled, so ``days`` rows are ``days`` calendar days; the
    first rows of a series average the rows that exist.
    """
    w = Window.partitionBy(*keys).orderBy("Date").rowsBetween(-(days - 1), 0)
    return dense.select(*keys, "Date", *[F.avg(F.col(m).cast("double")).over(w).alias(m) for m in MEASURES])


def weekday_profile(dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean daily Sales per weekday (Monday = 0, ``Mon`` .. ``Sun``), zero days included."""
    return dense.groupBy(
        *keys, monday_weekday("Date").alias("Weekday"), short_day_name("Date").alias("DayName")
    ).agg(F.avg(F.col("Sales").cast("double")).alias("MeanSales"))


def long_measures(series: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per series, date and measure: ``Measure, Ordinal, Value`` (double)."""
    entries = F.array(
        *[
            F.struct(F.lit(m).alias("Measure"), F.lit(i).alias("Ordinal"), F.col(m).cast("double").alias("Value"))
            for i, m in enumerate(measures)
        ]
    )
    return series.select(*keys, "Date", F.inline(entries))


def describe_series(dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each measure.

    Quartiles are exact, interpolated linearly between order statistics at
    position q * (n - 1). Each group is one series' days, so the exact
    percentile's per-group buffer stays bounded by the calendar span.
    """
    long = long_measures(dense, keys)
    return long.groupBy(*keys, "Measure", "Ordinal").agg(
        F.count("Value").cast("bigint").alias("Count"),
        F.avg("Value").alias("Mean"),
        F.stddev_samp("Value").alias("Std"),
        F.min("Value").alias("Min"),
        F.percentile("Value", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("Value").alias("Max"),
    ).select(
        *keys,
        "Measure",
        "Count",
        "Mean",
        "Std",
        "Min",
        F.col("_q")[0].alias("Q1"),
        F.col("_q")[1].alias("Median"),
        F.col("_q")[2].alias("Q3"),
        "Max",
    )


def profit_margin(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total revenue, total profit and ``100 * profit / revenue`` per series."""
    totals = daily.groupBy(*keys).agg(
        F.sum("Sales").cast(SERIES_MONEY).alias("TotalRevenue"),
        F.sum("Profit").cast(SERIES_MONEY).alias("TotalProfit"),
    )
    return totals.withColumn(
        "MarginPct",
        F.when(
            F.col("TotalRevenue") != 0,
            F.lit(100.0) * F.col("TotalProfit").cast("double") / F.col("TotalRevenue").cast("double"),
        ),
    )


def histogram(series: DataFrame, keys: Sequence[str], value: str = "Sales", bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``value`` per series, every bin kept.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    A constant series uses [v - 0.5, v + 0.5]. The bin of a value is first
    estimated by division, then moved by one where rounding put it on the
    wrong side of an edge computed the same way as the output edges.
    """
    vals = series.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bounds = vals.groupBy(*keys).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
    bounds = bounds.select(
        *keys,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    located = join_on_keys(vals, bounds, keys)

    def edge(b):
        return F.col("_lo") + (b - 1) * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    located = located.withColumn("_b", guess)
    located = located.withColumn(
        "_b",
        F.when((F.col("_b") > 1) & (F.col("_v") < edge(F.col("_b"))), F.col("_b") - 1)
        .when((F.col("_b") < bins) & (F.col("_v") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = located.groupBy(*keys, F.col("_b").alias("Bin")).agg(F.count(F.lit(1)).alias("Count"))
    all_bins = bounds.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("Bin"))
    out = join_on_keys(all_bins, counts, keys, on=["Bin"], how="left")
    return out.select(
        *keys,
        F.col("Bin").cast("int"),
        edge(F.col("Bin")).alias("Lo"),
        (F.col("_lo") + F.col("Bin") * F.col("_w")).alias("Hi"),
        F.coalesce(F.col("Count"), F.lit(0)).cast("bigint").alias("Count"),
    )


def series_extent(grains: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Rows, first and last date of each series at each named grain."""
    frames = [
        df.groupBy(*keys).agg(
            F.count(F.lit(1)).cast("bigint").alias("Rows"),
            F.min("Date").alias("FirstDate"),
            F.max("Date").alias("LastDate"),
        ).select(*keys, F.lit(name).alias("Grain"), "Rows", "FirstDate", "LastDate")
        for name, df in grains.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
