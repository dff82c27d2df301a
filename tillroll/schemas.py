"""Fixed schemas of the landed files and of the warehouse tables.

Every table of the warehouse has a fixed layout; the loaders never infer types.
Column names follow the warehouse's own naming (``OrderID``, ``DateKey`` ...),
while the raw order lines keep the snake_case names of the landing files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text fields of one order line, in file order, with the header the export uses
# and the width limit of the file layout in characters.
LINE_FIELDS = [
    # (column, header, width)
    ("order_id", "Order ID", 50),
    ("order_date", "Order Date", 20),
    ("ship_date", "Ship Date", 20),
    ("ship_mode", "Ship Mode", 50),
    ("customer_id", "Customer ID", 50),
    ("customer_name", "Customer Name", 50),
    ("segment", "Segment", 50),
    ("country", "Country", 50),
    ("city", "City", 50),
    ("state", "State", 50),
    ("postal_code", "Postal Code", 20),
    ("region", "Region", 50),
    ("product_id", "Product ID", 50),
    ("category", "Category", 50),
    ("sub_category", "Sub-Category", 50),
    ("product_name", "Product Name", 200),
    ("sales", "Sales", 50),
    ("quantity", "Quantity", 50),
    ("discount", "Discount", 50),
    ("profit", "Profit", 50),
]

LINE_TEXT_COLUMNS = [name for name, _, _ in LINE_FIELDS]

# One line of a sales file as read: row number plus 20 untyped text fields.
RAW_LINE = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in LINE_TEXT_COLUMNS]
)

# The same line tagged with the file that holds it.
RAW_LINE_WITH_FILE = T.StructType(RAW_LINE.fields + [T.StructField("source_file", T.StringType())])

# Staging columns: the raw line renamed and typed (amounts to cents, quantity to int).
STAGING_RENAMES = [
    ("row_id", "RowID"),
    ("order_id", "OrderID"),
    ("order_date", "OrderDate"),
    ("ship_date", "ShipDate"),
    ("ship_mode", "ShipMode"),
    ("customer_id", "CustomerID"),
    ("customer_name", "CustomerName"),
    ("segment", "Segment"),
    ("country", "Country"),
    ("city", "City"),
    ("state", "State"),
    ("postal_code", "PostalCode"),
    ("region", "Region"),
    ("product_id", "ProductID"),
    ("category", "Category"),
    ("sub_category", "SubCategory"),
    ("product_name", "ProductName"),
    ("sales", "Sales"),
    ("quantity", "Quantity"),
    ("discount", "Discount"),
    ("profit", "Profit"),
]

SALES = T.DecimalType(10, 2)
DISCOUNT = T.DecimalType(5, 2)
TOTAL = T.DecimalType(20, 2)
SERIES_MONEY = T.DecimalType(38, 4)

STAGING_SALES = T.StructType(
    [T.StructField("RowID", T.LongType())]
    + [T.StructField(new, T.StringType()) for old, new in STAGING_RENAMES[1:17]]
    + [
        T.StructField("Sales", SALES),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Discount", DISCOUNT),
        T.StructField("Profit", SALES),
    ]
)

# Staged rows also carry the computed date key and the file they came from.
STAGED_LINE = T.StructType(
    STAGING_SALES.fields
    + [T.StructField("DateKey", T.IntegerType()), T.StructField("SourceFile", T.StringType())]
)

# Fields of the holiday file, in order.
HOLIDAY_FILE = T.StructType([T.StructField(c, T.StringType()) for c in ["Date", "Holiday", "WeekDay", "Month", "Day", "Year"]])

DIM_HOLIDAY = T.StructType(
    [
        T.StructField("HolidayKey", T.IntegerType()),
        T.StructField("HolidayDate", T.DateType()),
        T.StructField("HolidayName", T.StringType()),
        T.StructField("WeekDay", T.StringType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
    ]
)

DIM_CATEGORY = T.StructType(
    [
        T.StructField("CategoryKey", T.IntegerType()),
        T.StructField("Category", T.StringType()),
        T.StructField("SubCategory", T.StringType()),
    ]
)

DIM_TIME = T.StructType(
    [
        T.StructField("DateKey", T.IntegerType()),
        T.StructField("FullDate", T.DateType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Week", T.IntegerType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("DayName", T.StringType()),
        T.StructField("MonthName", T.StringType()),
        T.StructField("IsHoliday", T.BooleanType()),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("SalesKey", T.LongType()),
        T.StructField("OrderID", T.StringType()),
        T.StructField("DateKey", T.IntegerType()),
        T.StructField("CategoryKey", T.IntegerType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Segment", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Sales", SALES),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Discount", DISCOUNT),
        T.StructField("Profit", SALES),
        T.StructField("IsHoliday", T.BooleanType()),
    ]
)

AGG_MONTHLY_SALES = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("TotalSales", TOTAL),
        T.StructField("TotalProfit", TOTAL),
        T.StructField("OrderCount", T.LongType()),
    ]
)

AGG_CATEGORY_SALES = T.StructType(
    [
        T.StructField("Category", T.StringType()),
        T.StructField("SubCategory", T.StringType()),
        T.StructField("TotalSales", TOTAL),
        T.StructField("TotalProfit", TOTAL),
        T.StructField("AvgDiscount", DISCOUNT),
        T.StructField("TotalQuantity", T.LongType()),
    ]
)

# The seven warehouse tables in creation order.
WAREHOUSE_TABLES = {
    "staging_sales": STAGING_SALES,
    "dim_holiday": DIM_HOLIDAY,
    "dim_category": DIM_CATEGORY,
    "dim_time": DIM_TIME,
    "fact_sales": FACT_SALES,
    "agg_monthly_sales": AGG_MONTHLY_SALES,
    "agg_category_sales": AGG_CATEGORY_SALES,
}

# The four measures of a sales series, in model-input order.
MEASURES = ["Sales", "Profit", "Quantity", "OrderCount"]

DAILY_SERIES_MEASURES = T.StructType(
    [
        T.StructField("Sales", SERIES_MONEY),
        T.StructField("Profit", SERIES_MONEY),
        T.StructField("Quantity", T.LongType()),
        T.StructField("OrderCount", T.LongType()),
    ]
)
