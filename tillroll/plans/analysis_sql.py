"""What the analysis jobs return, stated as DuckDB SQL over the input tables."""

from __future__ import annotations

from tillroll.plans.warehouse_sql import decimal_of, load_sql, order_date_of

CUSTOMER_CONCENTRATION_SQL = load_sql(
    """SELECT Year, Month, Region, Rank, CustomerID, TotalSales, Lines,
  TotalSales::DOUBLE / NULLIF(AllSales, 0)::DOUBLE AS SalesShare, Lines / AllLines AS LineShare,
  (SUM(TotalSales) OVER w)::DOUBLE / NULLIF(AllSales, 0)::DOUBLE AS TopSalesShare, (SUM(Lines) OVER w) / AllLines AS TopLineShare
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Year, Month, Region ORDER BY CustomerID IS NULL, TotalSales DESC, CustomerID) AS INTEGER) AS Rank,
    SUM(TotalSales) OVER (PARTITION BY Year, Month, Region) AS AllSales, SUM(Lines) OVER (PARTITION BY Year, Month, Region) AS AllLines
  FROM (
    SELECT CAST(DateKey // 10000 AS INTEGER) AS Year, CAST(DateKey // 100 % 100 AS INTEGER) AS Month, Region, CustomerID,
      CAST(SUM(COALESCE(Sales, 0)) AS DECIMAL(20,2)) AS TotalSales, COUNT(*) AS Lines
    FROM facts WHERE DateKey IS NOT NULL GROUP BY ALL
  )
)
WHERE Rank <= 10 AND CustomerID IS NOT NULL
WINDOW w AS (PARTITION BY Year, Month, Region ORDER BY Rank)"""
)

CUSTOMER_RETENTION_SQL = load_sql(
    """, bought AS (
  SELECT CustomerID, Sales, make_date(DateKey // 10000, DateKey // 100 % 100, 1) AS Month
  FROM facts WHERE CustomerID IS NOT NULL AND DateKey IS NOT NULL
),
cohort AS (SELECT CustomerID, MIN(Month) AS CohortMonth FROM bought GROUP BY CustomerID),
sizes AS (SELECT CohortMonth, COUNT(*) AS CohortSize FROM cohort GROUP BY CohortMonth)
SELECT CohortMonth, CAST(date_diff('month', CohortMonth, Month) AS INTEGER) AS MonthsSince,
  CohortSize, COUNT(DISTINCT CustomerID) AS ActiveCustomers, COUNT(DISTINCT CustomerID) / CohortSize AS Retention,
  CAST(SUM(Sales) AS DECIMAL(20,2)) AS TotalSales
FROM bought JOIN cohort USING (CustomerID) JOIN sizes USING (CohortMonth) GROUP BY CohortMonth, CohortSize, Month"""
)

SUBCATEGORY_AFFINITY_SQL = load_sql(
    """, baskets AS (
  SELECT DISTINCT OrderID, SubCategory FROM facts JOIN categories USING (CategoryKey) WHERE OrderID IS NOT NULL
),
sizes AS (SELECT SubCategory, COUNT(*) AS n FROM baskets GROUP BY SubCategory)
SELECT a.SubCategory AS SubCategoryA, b.SubCategory AS SubCategoryB, COUNT(*) AS OrdersBoth,
  MAX(x.n) AS OrdersA, MAX(y.n) AS OrdersB,
  COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT OrderID) FROM baskets) / (MAX(x.n)::DOUBLE * MAX(y.n)) AS Lift
FROM baskets a JOIN baskets b ON a.OrderID = b.OrderID AND a.SubCategory < b.SubCategory
JOIN sizes x ON x.SubCategory = a.SubCategory JOIN sizes y ON y.SubCategory = b.SubCategory
GROUP BY a.SubCategory, b.SubCategory"""
)

LATE_LINE_REPORT_SQL = f"""WITH lines AS (
  SELECT f.file_name, f.landed_at, l.source_file, {order_date_of("l.order_date")} AS ordered,
    CAST(f.landed_at AT TIME ZONE 'UTC' AS DATE) AS landed, landed - ordered AS delay
  FROM landed_files f LEFT JOIN order_lines l ON l.source_file = f.file_name
)
SELECT file_name AS FileName, landed_at AS LandedAt, COUNT(source_file) AS Lines, COUNT(ordered) AS DatedLines,
  COUNT(*) FILTER (delay > 7) AS LateLines, AVG(delay) FILTER (delay > 7) AS MeanDaysLate,
  CAST(MAX(delay) FILTER (delay > 7) AS INTEGER) AS MaxDaysLate,
  AVG(CAST(date_trunc('month', landed) > date_trunc('month', ordered) AS INTEGER)) FILTER (delay > 7) AS MissedMonthShare
FROM lines GROUP BY file_name, landed_at"""

RESEND_CORRECTIONS_SQL = rf"""WITH lines AS (
  SELECT row_id, source_file, landed_at, {decimal_of("sales", 38, 4)} AS sales, {decimal_of("profit", 38, 4)} AS profit,
    first_value(source_file) OVER (PARTITION BY row_id ORDER BY landed_at, source_file) AS first_file
  FROM order_lines JOIN landed_files ON source_file = file_name WHERE regexp_full_match(source_file, 'sales.*\.csv')
)
SELECT DISTINCT n.source_file AS SourceFile, n.row_id AS RowID, n.first_file AS FirstFile, o.sales AS OldSales,
  n.sales AS NewSales, o.profit AS OldProfit, n.profit AS NewProfit
FROM lines n JOIN lines o ON n.row_id = o.row_id AND o.source_file = n.first_file
WHERE n.source_file <> n.first_file AND regexp_full_match(n.source_file, 'sales.*_resend\.csv')
  AND (o.sales IS DISTINCT FROM n.sales OR o.profit IS DISTINCT FROM n.profit)"""

MERGE_CORRECTIONS_SQL = load_sql(
    """SELECT DISTINCT * FROM (
  SELECT s.* FROM staged s LEFT JOIN landed_files f ON s.SourceFile = f.file_name
  QUALIFY rank() OVER (PARTITION BY RowID ORDER BY landed_at DESC NULLS LAST, SourceFile DESC) = 1
)"""
)

HOLIDAY_UPLIFT_SQL = load_sql(
    """, named AS (
  SELECT DISTINCT holiday AS Holiday, CAST(try_strptime(holiday_date, '%Y-%m-%d') AS DATE) AS Day
  FROM holiday_dates WHERE regexp_full_match(holiday_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
days AS (
  SELECT c.FullDate, c.Year, c.Month, c.DayOfWeek, COALESCE(SUM(f.Sales), 0)::DOUBLE AS Sales
  FROM calendar c LEFT JOIN facts f USING (DateKey) GROUP BY ALL
),
judged AS (
  SELECT *, AVG(Sales) FILTER (NOT EXISTS (FROM named WHERE Day = FullDate)) OVER (PARTITION BY Year, Month, DayOfWeek) AS Normal
  FROM days
)
SELECT Holiday, CAST(date_diff('day', Day, FullDate) AS INTEGER) AS DayOffset, COUNT(*) AS Days,
  AVG(Sales) AS MeanSales, AVG(Normal) AS NormalSales, AVG(Sales) / NULLIF(AVG(Normal), 0) - 1 AS Uplift
FROM named JOIN judged ON FullDate BETWEEN Day - 7 AND Day + 7
WHERE Day IS NOT NULL AND Normal IS NOT NULL GROUP BY ALL"""
)

RECONCILE_STUDY_SALES_SQL = load_sql(
    f""", dated AS (
  SELECT l.*, ({order_date_of("order_date")}) AS Date, COALESCE({decimal_of("sales", 28, 4)}, 0) AS exact,
    ({decimal_of("sales", 10, 2)}) AS rounded, f.LoadOrder, source_file IN (FROM rejected) AS refused,
    category IS NULL OR sub_category IS NULL AS bare, regexp_full_match(source_file, 'sales_chunk_.*\\.csv') AS study
  FROM lines l JOIN files f ON f.SourceFile = l.source_file
),
judged AS (
  SELECT *, CASE WHEN refused THEN 'rejected' WHEN bare THEN 'bare'
    WHEN LoadOrder > MIN(LoadOrder) FILTER (NOT refused AND NOT bare) OVER (PARTITION BY order_id, Date, rounded, customer_id)
    THEN 'replayed' ELSE 'fact' END AS fate
  FROM dated WHERE Date IS NOT NULL
)
SELECT Date, COALESCE(SUM(exact) FILTER (study), 0) AS StudySales,
  COALESCE(SUM(rounded) FILTER (fate = 'fact'), 0) AS WarehouseSales,
  COALESCE(SUM(exact) FILTER (study AND fate = 'rejected'), 0) AS RejectedSales,
  COALESCE(SUM(exact) FILTER (study AND fate = 'bare'), 0) AS NoCategorySales,
  COALESCE(SUM(exact) FILTER (study AND fate = 'replayed'), 0) AS ReplayedSales,
  COALESCE(SUM(exact) FILTER (NOT study AND fate = 'fact'), 0) AS BackfillSales,
  COALESCE(SUM(COALESCE(rounded, 0) - exact) FILTER (fate = 'fact'), 0) AS RoundingDiff
FROM judged WHERE study OR fate = 'fact' GROUP BY Date"""
)
