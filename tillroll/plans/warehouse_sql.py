"""What the warehouse jobs return, stated as DuckDB SQL over the input tables.

The load is written in closed form: a staged line with both category parts
becomes a fact exactly when its file is the first accepted file, in load order,
that holds its (OrderID, DateKey, Sales, CustomerID) key, nulls matching nulls.
That is what loading the files one at a time gives, because every key of a file
is stored by the end of that file. The chain is instantiated for the batch
load's order (file name) and for the stream's (landing time, then name).
"""

from __future__ import annotations

_TEXT_WIDTHS = [
    # Width limits of the file layout, in characters.
    ("order_id", 50),
    ("order_date", 20),
    ("ship_date", 20),
    ("ship_mode", 50),
    ("customer_id", 50),
    ("customer_name", 50),
    ("segment", 50),
    ("country", 50),
    ("city", 50),
    ("state", 50),
    ("postal_code", 20),
    ("region", 50),
    ("product_id", 50),
    ("category", 50),
    ("sub_category", 50),
    ("product_name", 200),
    ("sales", 50),
    ("quantity", 50),
    ("discount", 50),
    ("profit", 50),
]

_DEC = r"'-?[0-9]+(\.[0-9]+)?'"


def order_date_of(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def _iso_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def decimal_of(col: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_DEC}) THEN TRY_CAST({col} AS DECIMAL({p},{s})) END"


def _integer(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS INTEGER) END"


def _violation_selects() -> str:
    parts = [
        f"SELECT source_file AS SourceFile, row_id AS RowID, '{c}' AS \"Column\", 'width' AS Code "
        f"FROM lines WHERE length({c}) > {w}"
        for c, w in _TEXT_WIDTHS
    ]
    parts.append(
        "SELECT source_file, row_id, 'quantity', 'number' FROM lines "
        f"WHERE quantity IS NOT NULL AND ({_integer('quantity')}) IS NULL"
    )
    for c, (p, s) in {"sales": (10, 2), "discount": (5, 2), "profit": (10, 2)}.items():
        parts.append(
            f"SELECT source_file, row_id, '{c}', 'number' FROM lines "
            f"WHERE {c} IS NOT NULL AND ({decimal_of(c, p, s)}) IS NULL"
        )
    parts.append(
        "SELECT source_file, row_id, 'order_date', 'calendar' FROM lines "
        f"WHERE ({order_date_of('order_date')}) NOT BETWEEN DATE '2014-01-01' AND DATE '2018-12-31'"
    )
    return "\n  UNION ALL\n  ".join(parts)


_CHAIN = (
    r"""
files AS (
  SELECT file_name AS SourceFile, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS LoadOrder
  FROM landed_files WHERE regexp_full_match(file_name, 'sales.*\.csv')
),
lines AS (SELECT * FROM order_lines WHERE source_file IN (SELECT SourceFile FROM files)),
violations AS (
  SELECT DISTINCT * FROM (
  """
    + _violation_selects()
    + r"""
  )
),
rejected AS (SELECT DISTINCT SourceFile FROM violations),
staged AS (
  SELECT row_id AS RowID, order_id AS OrderID, order_date AS OrderDate, ship_date AS ShipDate,
    ship_mode AS ShipMode, customer_id AS CustomerID, customer_name AS CustomerName, segment AS Segment,
    country AS Country, city AS City, state AS State, postal_code AS PostalCode, region AS Region,
    product_id AS ProductID, category AS Category, sub_category AS SubCategory, product_name AS ProductName,
    """
    + decimal_of("sales", 10, 2)
    + """ AS Sales,
    """
    + _integer("quantity")
    + """ AS Quantity,
    """
    + decimal_of("discount", 5, 2)
    + """ AS Discount,
    """
    + decimal_of("profit", 10, 2)
    + """ AS Profit,
    CAST(strftime(("""
    + order_date_of("order_date")
    + r"""), '%Y%m%d') AS INTEGER) AS DateKey,
    source_file AS SourceFile
  FROM lines WHERE source_file NOT IN (SELECT SourceFile FROM rejected)
),
ordered AS (SELECT s.*, f.LoadOrder FROM staged s JOIN files f USING (SourceFile)),
categories AS (
  SELECT CAST(row_number() OVER (ORDER BY FirstLoad, Category NULLS FIRST, SubCategory NULLS FIRST) AS INTEGER)
      AS CategoryKey, Category, SubCategory
  FROM (SELECT Category, SubCategory, MIN(LoadOrder) AS FirstLoad FROM ordered GROUP BY ALL)
),
candidates AS (
  SELECT *, MIN(LoadOrder) OVER (PARTITION BY OrderID, DateKey, Sales, CustomerID) AS FirstLoad
  FROM ordered WHERE Category IS NOT NULL AND SubCategory IS NOT NULL
),
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, d AS FullDate,
    CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month,
    CAST(floor((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) / 7) + 1 AS INTEGER) AS Week,
    CAST(dayofweek(d) + 1 AS INTEGER) AS DayOfWeek, dayname(d) AS DayName, monthname(d) AS MonthName
  FROM (SELECT CAST(unnest(generate_series(DATE '2014-01-01', DATE '2018-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
),
holiday_keys AS (
  SELECT DISTINCT CAST(strftime(("""
    + _iso_date("holiday_date")
    + """), '%Y%m%d') AS INTEGER) AS DateKey
  FROM holiday_dates
),
flagged AS (
  SELECT c.*, c.DateKey IN (SELECT DateKey FROM holiday_keys WHERE DateKey IS NOT NULL) AS IsHoliday FROM calendar c
),
facts AS (
  SELECT CAST(row_number() OVER (ORDER BY c.LoadOrder, c.RowID) AS BIGINT) AS SalesKey, c.OrderID, c.DateKey,
    k.CategoryKey, c.CustomerID, c.Segment, c.City, c.State, c.Region, c.Sales, c.Quantity, c.Discount,
    c.Profit, COALESCE(f.IsHoliday, false) AS IsHoliday, c.SourceFile, c.RowID, c.LoadOrder
  FROM candidates c
  JOIN categories k ON c.Category = k.Category AND c.SubCategory = k.SubCategory
  LEFT JOIN flagged f ON c.DateKey = f.DateKey
  WHERE c.LoadOrder = c.FirstLoad
),
monthly AS (
  SELECT t.Year, t.Month, f.Region, k.Category,
    CAST(SUM(f.Sales) AS DECIMAL(20,2)) AS TotalSales, CAST(SUM(f.Profit) AS DECIMAL(20,2)) AS TotalProfit,
    CAST(COUNT(DISTINCT f.OrderID) AS BIGINT) AS OrderCount
  FROM facts f JOIN flagged t ON f.DateKey = t.DateKey JOIN categories k ON f.CategoryKey = k.CategoryKey
  GROUP BY ALL
),
category_summary AS (
  SELECT Category, SubCategory, TotalSales, TotalProfit,
    CAST(CAST(CASE WHEN n > 0 THEN (2 * cents + n) // (2 * n) END AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2))
      AS AvgDiscount,
    TotalQuantity
  FROM (
    SELECT k.Category, k.SubCategory,
      CAST(SUM(f.Sales) AS DECIMAL(20,2)) AS TotalSales, CAST(SUM(f.Profit) AS DECIMAL(20,2)) AS TotalProfit,
      SUM(CAST(f.Discount * 100 AS BIGINT)) AS cents, COUNT(f.Discount) AS n,
      CAST(SUM(f.Quantity) AS BIGINT) AS TotalQuantity
    FROM facts f JOIN categories k ON f.CategoryKey = k.CategoryKey
    GROUP BY ALL
  )
)
"""
)

_FACT_COLUMNS = (
    "SalesKey, OrderID, DateKey, CategoryKey, CustomerID, Segment, City, State, Region, "
    "Sales, Quantity, Discount, Profit, IsHoliday"
)


def load_sql(final: str, order: str = "file_name") -> str:
    return "WITH " + _CHAIN.replace("{order}", order) + "\n" + final


_ARRIVAL = "landed_at, file_name"

# Facts of a full load in file-name order.
LOAD_WAREHOUSE_SQL = load_sql(f"SELECT {_FACT_COLUMNS} FROM facts")
# The same load with files taken in landing order.
STREAM_LOAD_WAREHOUSE_SQL = load_sql(f"SELECT {_FACT_COLUMNS} FROM facts", _ARRIVAL)
VALIDATE_SALES_FILES_SQL = load_sql("SELECT * FROM violations")
STAGE_SALES_SQL = load_sql("SELECT * FROM staged")
UNPARSED_ORDER_DATES_SQL = load_sql("SELECT SourceFile, RowID, OrderDate FROM staged WHERE DateKey IS NULL")
NEW_CATEGORIES_SQL = load_sql("SELECT * FROM categories")
AGG_MONTHLY_SALES_SQL = load_sql("SELECT * FROM monthly")
STREAM_MONTHLY_SUMMARY_SQL = load_sql("SELECT * FROM monthly", _ARRIVAL)
AGG_CATEGORY_SALES_SQL = load_sql("SELECT * FROM category_summary")
BUILD_CALENDAR_SQL = load_sql("SELECT *, false AS IsHoliday FROM calendar")
FLAG_HOLIDAYS_SQL = load_sql("SELECT * FROM flagged")
REPLAYED_LINES_SQL = load_sql(
    """SELECT c.SourceFile, c.RowID, c.OrderID, c.DateKey, c.Sales, c.CustomerID,
  (SELECT MIN(f.SalesKey) FROM facts f
   WHERE f.OrderID IS NOT DISTINCT FROM c.OrderID AND f.DateKey IS NOT DISTINCT FROM c.DateKey
     AND f.Sales IS NOT DISTINCT FROM c.Sales AND f.CustomerID IS NOT DISTINCT FROM c.CustomerID) AS FirstSalesKey
FROM candidates c WHERE c.LoadOrder > c.FirstLoad"""
)
LOAD_AUDIT_SQL = load_sql(
    """SELECT f.SourceFile AS FileName, f.LoadOrder,
  CASE WHEN r.SourceFile IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS Status,
  CAST((SELECT COUNT(*) FROM order_lines l WHERE l.source_file = f.SourceFile) AS BIGINT) AS LinesRead,
  CAST((SELECT COUNT(*) FROM facts x WHERE x.SourceFile = f.SourceFile) AS BIGINT) AS FactsAdded,
  CAST((SELECT COUNT(*) FROM candidates c WHERE c.SourceFile = f.SourceFile AND c.LoadOrder > c.FirstLoad)
    AS BIGINT) AS LinesReplayed,
  CAST((SELECT COUNT(*) FROM ordered o WHERE o.SourceFile = f.SourceFile
    AND (o.Category IS NULL OR o.SubCategory IS NULL)) AS BIGINT) AS LinesNoCategory,
  CAST((SELECT COUNT(*) FROM facts x WHERE x.SourceFile = f.SourceFile AND x.DateKey IS NULL) AS BIGINT)
    AS NullDateKeys
FROM files f LEFT JOIN rejected r USING (SourceFile)"""
)
REPORT_KPIS_SQL = load_sql(
    """SELECT CAST(SUM(Sales) AS DECIMAL(20,2)) AS TotalRevenue, CAST(SUM(Profit) AS DECIMAL(20,2)) AS TotalProfit,
  CAST(COUNT(DISTINCT OrderID) AS BIGINT) AS OrderCount, CAST(COUNT(*) AS BIGINT) AS FactCount
FROM facts"""
)
REPORT_CATEGORY_BREAKDOWN_SQL = load_sql(
    """SELECT k.Category, CAST(SUM(f.Sales) AS DECIMAL(20,2)) AS TotalSales,
  CAST(SUM(f.Profit) AS DECIMAL(20,2)) AS TotalProfit,
  CAST(SUM(f.Sales) AS DOUBLE) / NULLIF(CAST((SELECT SUM(Sales) FROM facts) AS DOUBLE), 0) AS SalesShare
FROM facts f JOIN categories k ON f.CategoryKey = k.CategoryKey GROUP BY k.Category"""
)
REPORT_HOLIDAY_SALES_SQL = load_sql(
    """SELECT IsHoliday, CAST(SUM(Sales) AS DECIMAL(20,2)) AS TotalSales, CAST(SUM(Profit) AS DECIMAL(20,2)) AS TotalProfit,
  CAST(COUNT(DISTINCT OrderID) AS BIGINT) AS OrderCount, CAST(COUNT(DISTINCT DateKey) AS BIGINT) AS TradingDays,
  CAST(SUM(Sales) AS DECIMAL(20,2))::DOUBLE / COUNT(DISTINCT DateKey) AS SalesPerTradingDay
FROM facts WHERE DateKey IS NOT NULL GROUP BY IsHoliday"""
)
REPORT_MONTHLY_TREND_SQL = load_sql(
    """SELECT Year, Month, MonthlySales, AVG(CAST(MonthlySales AS DOUBLE)) OVER (PARTITION BY Month) AS MonthAverage
FROM (SELECT Year, Month, CAST(SUM(TotalSales) AS DECIMAL(20,2)) AS MonthlySales FROM monthly GROUP BY ALL)"""
)
REPORT_SUBCATEGORY_RANK_SQL = load_sql(
    """SELECT Category, SubCategory, TotalSales, TotalProfit,
  CAST(rank() OVER (ORDER BY TotalSales DESC NULLS LAST) AS INTEGER) AS SalesRank,
  CAST(rank() OVER (ORDER BY TotalProfit DESC NULLS LAST) AS INTEGER) AS ProfitRank
FROM category_summary"""
)
VERIFY_LOAD_COUNTS_SQL = load_sql(
    """SELECT * FROM (VALUES
  ('staging_sales', 0::BIGINT),
  ('dim_holiday', (SELECT COUNT(*) FROM holiday_dates)),
  ('dim_category', (SELECT COUNT(*) FROM categories)),
  ('dim_time', (SELECT COUNT(*) FROM calendar)),
  ('fact_sales', (SELECT COUNT(*) FROM facts)),
  ('agg_monthly_sales', (SELECT COUNT(*) FROM monthly)),
  ('agg_category_sales', (SELECT COUNT(*) FROM category_summary))
) AS t(TableName, RowCount)"""
)
RESET_WAREHOUSE_SQL = """SELECT * FROM (VALUES
  ('staging_sales', 0::BIGINT), ('dim_holiday', 0), ('dim_category', 0), ('dim_time', 1826),
  ('fact_sales', 0), ('agg_monthly_sales', 0), ('agg_category_sales', 0)
) AS t(TableName, RowCount)"""
CREATE_WAREHOUSE_SQL = """SELECT TableName, CAST(ColumnCount AS INTEGER) AS ColumnCount, CAST(0 AS BIGINT) AS RowCount
FROM (VALUES ('staging_sales', 21), ('dim_holiday', 7), ('dim_category', 3), ('dim_time', 9), ('fact_sales', 14),
  ('agg_monthly_sales', 7), ('agg_category_sales', 6)) AS t(TableName, ColumnCount)"""
LOAD_HOLIDAYS_SQL = (
    """SELECT CAST(row_number() OVER (ORDER BY HolidayDate NULLS FIRST, HolidayName NULLS FIRST) AS INTEGER) AS HolidayKey,
  HolidayDate, HolidayName, WeekDay, Month, Day, Year
FROM (SELECT """
    + _iso_date("holiday_date")
    + """ AS HolidayDate, holiday AS HolidayName, week_day AS WeekDay, """
    + _integer("month")
    + """ AS Month, """
    + _integer("day")
    + """ AS Day, """
    + _integer("year")
    + """ AS Year FROM holiday_dates)"""
)
VALIDATE_HOLIDAYS_SQL = (
    """WITH h AS (SELECT *, """
    + _iso_date("holiday_date")
    + """ AS d FROM holiday_dates),
problems AS (
  SELECT holiday_date, holiday, 'date' AS Problem FROM h WHERE d IS NULL
  UNION ALL SELECT holiday_date, holiday, 'month' FROM h WHERE d IS NOT NULL
    AND (("""
    + _integer("month")
    + """) IS NULL OR ("""
    + _integer("month")
    + """) <> month(d))
  UNION ALL SELECT holiday_date, holiday, 'day' FROM h WHERE d IS NOT NULL
    AND (("""
    + _integer("day")
    + """) IS NULL OR ("""
    + _integer("day")
    + """) <> day(d))
  UNION ALL SELECT holiday_date, holiday, 'year' FROM h WHERE d IS NOT NULL
    AND (("""
    + _integer("year")
    + """) IS NULL OR ("""
    + _integer("year")
    + """) <> year(d))
  UNION ALL SELECT holiday_date, holiday, 'weekday' FROM h WHERE d IS NOT NULL
    AND (week_day IS NULL OR week_day <> dayname(d))
  UNION ALL SELECT holiday_date, holiday, 'repeated' FROM holiday_dates
    GROUP BY ALL HAVING COUNT(*) > 1
)
SELECT DISTINCT holiday_date AS HolidayDate, holiday AS HolidayName, Problem FROM problems"""
)
DUPLICATE_ROW_IDS_SQL = """SELECT row_id AS RowID, CAST(COUNT(*) AS BIGINT) AS Lines,
  CAST(COUNT(DISTINCT source_file) AS BIGINT) AS Files,
  CAST(COUNT(DISTINCT (order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city,
    state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit))
    AS BIGINT) AS Variants
FROM order_lines GROUP BY row_id HAVING COUNT(*) > 1"""
ORDER_LANDING_FILES_SQL = r"""SELECT file_name AS FileName, landed_at AS LandedAt,
  regexp_full_match(file_name, 'sales.*\.csv') AS LoaderMatch,
  regexp_full_match(file_name, 'sales_chunk_.*\.csv') AS StudyMatch,
  CAST(CASE WHEN regexp_full_match(file_name, 'sales.*\.csv')
    THEN row_number() OVER (PARTITION BY regexp_full_match(file_name, 'sales.*\.csv') ORDER BY file_name) END AS INTEGER)
    AS NameOrder,
  CAST(CASE WHEN regexp_full_match(file_name, 'sales.*\.csv')
    THEN row_number() OVER (PARTITION BY regexp_full_match(file_name, 'sales.*\.csv') ORDER BY landed_at, file_name) END
    AS INTEGER) AS ArrivalOrder
FROM landed_files"""
