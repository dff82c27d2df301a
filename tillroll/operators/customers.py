"""Who buys and what sells together: concentration, retention and affinity over the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import TOTAL
from tillroll.session import cut_lineage

GROUP = ["Year", "Month", "Region"]


def customer_concentration(facts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by sales of every month and region, with their shares of its sales
    and lines, alone and added up from the first rank.

    Facts without a customer count in the totals only, those without a date nowhere. Sales
    shares are null where the total is 0."""
    dated = facts.where("DateKey IS NOT NULL").select(
        F.expr("DateKey div 10000").cast("int").alias("Year"),
        F.expr("DateKey div 100 % 100").cast("int").alias("Month"),
        *("Region", "CustomerID", "Sales"),
    )
    sales = F.coalesce(F.sum("Sales"), F.lit(0)).cast(TOTAL)
    customers = dated.groupBy(*GROUP, "CustomerID").agg(sales.alias("TotalSales"), F.count("*").alias("Lines"))
    totals = customers.groupBy(*GROUP).agg(F.sum("TotalSales").alias("AllSales"), F.sum("Lines").alias("AllLines"))

    place = Window.partitionBy(*GROUP).orderBy(F.desc("TotalSales"), "CustomerID")
    ranked = customers.where("CustomerID IS NOT NULL").withColumn("Rank", F.row_number().over(place)).where(F.col("Rank") <= top)
    a, b = ranked.alias("a"), totals.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in GROUP]
    joined = a.join(b, same).select("a.*", "AllSales", "AllLines")

    so_far = Window.partitionBy(*GROUP).orderBy("Rank").rowsBetween(Window.unboundedPreceding, 0)

    def share(part, total: str):
        return F.when(F.col(total) != 0, part.cast("double") / F.col(total).cast("double"))

    return joined.select(
        *(*GROUP, "Rank", "CustomerID", "TotalSales", "Lines"),
        share(F.col("TotalSales"), "AllSales").alias("SalesShare"),
        share(F.col("Lines"), "AllLines").alias("LineShare"),
        share(F.sum("TotalSales").over(so_far), "AllSales").alias("TopSalesShare"),
        share(F.sum("Lines").over(so_far), "AllLines").alias("TopLineShare"),
    )


def customer_retention(facts: DataFrame) -> DataFrame:
    """For the customers of each first month, how many buy again in each later month and what
    they spend. Facts without a customer or date are left out."""
    month = F.expr("make_date(DateKey div 10000, DateKey div 100 % 100, 1)")
    known = facts.where("CustomerID IS NOT NULL AND DateKey IS NOT NULL")
    active = known.groupBy("CustomerID", month.alias("Month")).agg(F.sum("Sales").alias("Sales"))
    first = active.groupBy("CustomerID").agg(F.min("Month").alias("CohortMonth"))
    since = F.months_between("Month", "CohortMonth").cast("int")
    months = active.join(first, "CustomerID").groupBy("CohortMonth", since.alias("MonthsSince"))
    counted = months.agg(F.count("*").alias("ActiveCustomers"), F.sum("Sales").cast(TOTAL).alias("TotalSales"))
    # Everyone is active in the first month; one row per pair of months is left here.
    size = F.max(F.when(F.col("MonthsSince") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("CohortMonth"))
    return counted.withColumn("CohortSize", size).select(
        *("CohortMonth", "MonthsSince", "CohortSize", "ActiveCustomers"),
        (F.col("ActiveCustomers") / F.col("CohortSize")).alias("Retention"),
        "TotalSales",
    )


def subcategory_affinity(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Pairs of sub-categories that share an order, with ``Lift``: how many times as often as if
    orders held them independently. An order counts once, however many lines it has, so it
    brings no more pairs than there are sub-categories."""
    names = categories.select("CategoryKey", "SubCategory")
    baskets = facts.where("OrderID IS NOT NULL").select("OrderID", "CategoryKey").join(names, "CategoryKey")
    baskets = cut_lineage(baskets.select("OrderID", "SubCategory").distinct())
    orders = baskets.groupBy("SubCategory").agg(F.count("*").alias("Orders"))
    total = baskets.agg(F.countDistinct("OrderID")).first()[0]
    a, b = baskets.toDF("OrderID", "SubCategoryA"), baskets.toDF("OrderID", "SubCategoryB")
    pairs = a.join(b, "OrderID").where("SubCategoryA < SubCategoryB")
    counted = pairs.groupBy("SubCategoryA", "SubCategoryB").agg(F.count("*").alias("OrdersBoth"))
    sized = counted.join(orders.toDF("SubCategoryA", "OrdersA"), "SubCategoryA").join(orders.toDF("SubCategoryB", "OrdersB"), "SubCategoryB")
    lift = F.col("OrdersBoth").cast("double") * total / (F.col("OrdersA").cast("double") * F.col("OrdersB"))
    return sized.select("SubCategoryA", "SubCategoryB", "OrdersBoth", "OrdersA", "OrdersB", lift.alias("Lift"))
