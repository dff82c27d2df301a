"""Summaries that can be added up: distinct orders and price quantiles of any set of months, regions
and categories from small sketches stored once for each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.summaries import with_dimensions

ORDER_SKETCH = 14  # 2**14 registers at most: a standard error of 0.8 %
PRICE_SKETCH = 800  # a rank error below half a percent
QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)

ORDER_SKETCHES = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Orders", T.BinaryType()),
    ]
)
PRICE_SKETCHES = T.StructType(
    [
        T.StructField("Category", T.StringType()),
        T.StructField("SubCategory", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Measure", T.StringType()),
        T.StructField("ValueCount", T.LongType()),
        T.StructField("Values", T.BinaryType()),
    ]
)


def order_sketches(facts: DataFrame, calendar: DataFrame, categories: DataFrame) -> DataFrame:
    """A sketch of the distinct orders of every year, month, region and category. Facts without date
    or order number are left out."""
    joined = with_dimensions(facts.where("OrderID IS NOT NULL"), calendar, categories)
    return joined.groupBy("Year", "Month", "Region", "Category").agg(F.hll_sketch_agg("OrderID", ORDER_SKETCH).alias("Orders"))


def order_counts(sketches: DataFrame) -> DataFrame:
    """Estimated distinct orders by month, by year and in all, each with and without a split by region
    and by category. An order in several months, regions or categories counts once."""
    periods = {"month": ["Year", "Month"], "year": ["Year"], "all": []}
    sets = [[*p, *r, *c] for p in periods.values() for r in ([], ["Region"]) for c in ([], ["Category"])]
    unsplit = {c: F.grouping(c).cast("boolean").alias(f"_no{c}") for c in ("Year", "Month", "Region", "Category")}
    merged = sketches.groupingSets(sets, "Year", "Month", "Region", "Category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("Orders")).alias("ApproxOrderCount"), *unsplit.values()
    )
    period = F.when(~F.col("_noMonth"), "month").when(~F.col("_noYear"), "year").otherwise("all")
    # Without any facts there is still a group of everything.
    return merged.where("ApproxOrderCount > 0").select(
        period.alias("Period"), "Year", "Month", (~F.col("_noRegion")).alias("ByRegion"), "Region",
        (~F.col("_noCategory")).alias("ByCategory"), "Category", "ApproxOrderCount",
    )


def price_sketches(facts: DataFrame, calendar: DataFrame, categories: DataFrame) -> DataFrame:
    """A sketch of the unit prices and one of the discounts of every sub-category and month."""
    joined = with_dimensions(facts, calendar, categories)
    price = F.when(F.col("Quantity") != 0, F.col("Sales").cast("double") / F.col("Quantity"))
    measures = F.array(
        F.struct(F.lit("UnitPrice").alias("Measure"), price.alias("Value")),
        F.struct(F.lit("Discount").alias("Measure"), F.col("Discount").cast("double").alias("Value")),
    )
    values = joined.select("Category", "SubCategory", "Year", "Month", F.inline(measures)).where("Value IS NOT NULL")
    return values.groupBy("Category", "SubCategory", "Year", "Month", "Measure").agg(
        F.count("*").alias("ValueCount"), F.kll_sketch_agg_double("Value", PRICE_SKETCH).alias("Values")
    )


def quantile(sketch: str, q: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(q)).alias(f"P{round(100 * q)}")


def price_quantiles(sketches: DataFrame) -> DataFrame:
    """Quantiles of every month, and of every year (Month null) from its months' sketches."""
    keys = ["Category", "SubCategory", "Year"]
    years = sketches.groupBy(*keys, "Measure").agg(
        F.sum("ValueCount").alias("ValueCount"), F.kll_merge_agg_double("Values", PRICE_SKETCH).alias("Values")
    )
    both = sketches.unionByName(years.withColumn("Month", F.lit(None).cast("int")))
    return both.select(*keys, "Month", "Measure", "ValueCount", *(quantile("Values", q) for q in QUANTILES))
