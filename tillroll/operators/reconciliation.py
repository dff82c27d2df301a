"""Why the forecasting study and the warehouse show different sales for one day.

The study sums every line of its files as it is. The warehouse rejects files, leaves out lines
without a category and lines that it already has, takes further files, and rounds to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_order_date
from tillroll.functions.files import STUDY_GLOB, matches_glob
from tillroll.functions.numbers import to_decimal
from tillroll.operators.loading import FACT, NO_CATEGORY, REPLAYED, classify_lines, order_staged
from tillroll.operators.staging import stage_lines
from tillroll.schemas import SERIES_MONEY

REJECTED = "rejected"


def reconcile_study_sales(lines: DataFrame, files: DataFrame, rejected: DataFrame) -> DataFrame:
    """Sales of each order date on both sides, and the gap split by cause:

    StudySales - RejectedSales - NoCategorySales - ReplayedSales + BackfillSales + RoundingDiff
    = WarehouseSales.

    ``files`` lists the loader's files in load order, ``rejected`` those that load nothing. Lines
    without a real order date are in neither series."""
    dated = lines.withColumns({"Date": parse_order_date("order_date"), "exact": F.coalesce(to_decimal("sales", 28, 4), F.lit(0))})
    dated = dated.where("Date IS NOT NULL")
    refused = rejected.withColumnRenamed("SourceFile", "source_file")
    staged = stage_lines(dated.join(refused, "source_file", "left_anti"), keep=("Date", "exact"))
    parts = ["SourceFile", "Date", "exact", "Sales", "Fate"]
    loaded = classify_lines(order_staged(staged, files)).select(parts)
    unread = dated.join(refused, "source_file", "left_semi").withColumnsRenamed({"source_file": "SourceFile"})
    unread = unread.select("SourceFile", "Date", "exact", F.lit(None).cast("decimal(10,2)").alias("Sales"), F.lit(REJECTED).alias("Fate"))

    study, fact = matches_glob("SourceFile", STUDY_GLOB), F.col("Fate") == FACT

    def total(which: Column, amount: str | Column = "exact") -> Column:
        amount = F.col(amount) if isinstance(amount, str) else amount
        return F.coalesce(F.sum(F.when(which, amount)), F.lit(0)).cast(SERIES_MONEY)

    return loaded.unionByName(unread).where(study | fact).groupBy("Date").agg(
        total(study).alias("StudySales"),
        total(fact, "Sales").alias("WarehouseSales"),
        total(study & (F.col("Fate") == REJECTED)).alias("RejectedSales"),
        total(study & (F.col("Fate") == NO_CATEGORY)).alias("NoCategorySales"),
        total(study & (F.col("Fate") == REPLAYED)).alias("ReplayedSales"),
        total(~study & fact).alias("BackfillSales"),
        total(fact, F.coalesce("Sales", F.lit(0)) - F.col("exact")).alias("RoundingDiff"),
    )
