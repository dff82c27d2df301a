"""The report pages: overview cards, category breakdown, holiday sales, monthly
trend and sub-category ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import TOTAL


def report_kpis(facts: DataFrame) -> DataFrame:
    """Total revenue and profit, distinct orders and fact count over all facts."""
    return facts.agg(
        F.sum("Sales").cast(TOTAL).alias("TotalRevenue"),
        F.sum("Profit").cast(TOTAL).alias("TotalProfit"),
        F.countDistinct("OrderID").cast("long").alias("OrderCount"),
        F.count(F.lit(1)).cast("long").alias("FactCount"),
    )


def report_category_breakdown(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales, profit and share of all sales per Category.

    The share divides by the grand total, taken with a window over the grouped
    result, which has one row per category.
    """
    cats = categories.select("CategoryKey", "Category")
    grouped = facts.join(cats, "CategoryKey").groupBy("Category").agg(
        F.sum("Sales").cast(TOTAL).alias("TotalSales"),
        F.sum("Profit").cast(TOTAL).alias("TotalProfit"),
    )
    total = F.sum("TotalSales").over(Window.partitionBy())
    return grouped.select(
        "Category",
        "TotalSales",
        "TotalProfit",
        F.when(total != 0, F.col("TotalSales").cast("double") / total.cast("double")).alias("SalesShare"),
    )


def report_holiday_sales(facts: DataFrame) -> DataFrame:
    """Holiday against other days over facts with a date: totals, orders,
    trading days and sales per trading day."""
    return (
        facts.where(F.col("DateKey").isNotNull())
        .groupBy("IsHoliday")
        .agg(
            F.sum("Sales").cast(TOTAL).alias("TotalSales"),
            F.sum("Profit").cast(TOTAL).alias("TotalProfit"),
            F.countDistinct("OrderID").cast("long").alias("OrderCount"),
            F.countDistinct("DateKey").cast("long").alias("TradingDays"),
        )
        .withColumn("SalesPerTradingDay", F.col("TotalSales").cast("double") / F.col("TradingDays"))
    )


def report_monthly_trend(monthly: DataFrame) -> DataFrame:
    """Sales per (Year, Month) with the mean of that calendar month across years."""
    per_month = monthly.groupBy("Year", "Month").agg(F.sum("TotalSales").cast(TOTAL).alias("MonthlySales"))
    return per_month.withColumn(
        "MonthAverage", F.avg(F.col("MonthlySales").cast("double")).over(Window.partitionBy("Month"))
    )


def report_subcategory_rank(category_summary: DataFrame) -> DataFrame:
    """Rank every sub-category by sales and by profit (ties share a rank, nulls last).

    The category summary has one row per (Category, SubCategory), so one
    unpartitioned window over it is small.
    """
    by_sales = Window.orderBy(F.col("TotalSales").desc_nulls_last())
    by_profit = Window.orderBy(F.col("TotalProfit").desc_nulls_last())
    return category_summary.select(
        "Category",
        "SubCategory",
        "TotalSales",
        "TotalProfit",
        F.rank().over(by_sales).cast("int").alias("SalesRank"),
        F.rank().over(by_profit).cast("int").alias("ProfitRank"),
    )
