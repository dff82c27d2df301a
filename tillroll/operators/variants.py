"""Keys that are one to a reader but several to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import TOTAL

# Compares text without regard to case and trailing spaces.
LOOSE = "UTF8_LCASE_RTRIM"
FIELDS = ["Category", "SubCategory", "Region", "CustomerID"]


def name_variants(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Every spelling of a category, sub-category, region or customer number that differs from another
    only by case or trailing spaces, with the facts and sales it splits off from ``MainValue``, the
    spelling with the most facts (the first by code point if several have)."""
    named = facts.join(categories.select("CategoryKey", "Category", "SubCategory"), "CategoryKey")
    entries = F.array(*(F.struct(F.lit(f).alias("Field"), F.col(f).alias("Value")) for f in FIELDS))
    long = named.select(F.inline(entries), "Sales").where("Value IS NOT NULL")
    spellings = long.groupBy("Field", "Value").agg(
        F.count("*").alias("FactCount"), F.coalesce(F.sum("Sales"), F.lit(0)).cast(TOTAL).alias("TotalSales")
    )
    alike = Window.partitionBy("Field", F.collate("Value", LOOSE))
    first = F.first("Value").over(alike.orderBy(F.desc("FactCount"), "Value"))
    together = F.sum("TotalSales").over(alike)
    share = F.when(together != 0, F.col("TotalSales").cast("double") / together.cast("double"))
    found = spellings.select(
        "Field", "Value", first.alias("MainValue"), "FactCount", "TotalSales", share.alias("SalesShare"), F.count("*").over(alike).alias("_n")
    )
    return found.where("_n > 1").drop("_n")
