"""What the study jobs return, stated as DuckDB SQL over the input tables.

The tests run these statements over ``order_lines`` (registered under that
name) and compare them with the Spark jobs. One chain of common table
expressions is written once and instantiated for the per-series study
(keys Region, Category) and for the company-wide study (no keys).
"""

from __future__ import annotations

from collections.abc import Sequence

_STUDY_CHAIN = r"""
study AS (
  SELECT region AS Region, category AS Category, order_id,
    CASE
      WHEN regexp_full_match(order_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
    END AS Date,
    CASE WHEN regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sales AS DECIMAL(28,4)) END AS sales,
    CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit AS DECIMAL(28,4)) END AS profit,
    CASE WHEN regexp_full_match(quantity, '[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS quantity
  FROM order_lines
  WHERE regexp_full_match(source_file, 'sales_chunk_.*\.csv')
),
daily AS (
  SELECT {kc} Date,
    CAST(COALESCE(SUM(sales), 0) AS DECIMAL(38,4)) AS Sales,
    CAST(COALESCE(SUM(profit), 0) AS DECIMAL(38,4)) AS Profit,
    CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS Quantity,
    CAST(COUNT(DISTINCT order_id) AS BIGINT) AS OrderCount
  FROM study WHERE Date IS NOT NULL GROUP BY {kc} Date
),
bounds AS (SELECT {kc} MIN(Date) AS lo, MAX(Date) AS hi FROM daily GROUP BY ALL),
days AS (SELECT {kc} CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date FROM bounds),
dense AS (
  SELECT {dkc} d.Date,
    CAST(COALESCE(s.Sales, 0) AS DECIMAL(38,4)) AS Sales,
    CAST(COALESCE(s.Profit, 0) AS DECIMAL(38,4)) AS Profit,
    CAST(COALESCE(s.Quantity, 0) AS BIGINT) AS Quantity,
    CAST(COALESCE(s.OrderCount, 0) AS BIGINT) AS OrderCount
  FROM days d LEFT JOIN daily s ON {dsj} d.Date = s.Date
),
weekly AS (
  SELECT {kc} CAST(Date + CAST(7 - isodow(Date) AS INTEGER) AS DATE) AS Date,
    CAST(SUM(Sales) AS DECIMAL(38,4)) AS Sales, CAST(SUM(Profit) AS DECIMAL(38,4)) AS Profit,
    CAST(SUM(Quantity) AS BIGINT) AS Quantity, CAST(SUM(OrderCount) AS BIGINT) AS OrderCount
  FROM dense GROUP BY ALL
),
rolling AS (
  SELECT {kc} Date,
    AVG(CAST(Sales AS DOUBLE)) OVER w AS Sales, AVG(CAST(Profit AS DOUBLE)) OVER w AS Profit,
    AVG(CAST(Quantity AS DOUBLE)) OVER w AS Quantity, AVG(CAST(OrderCount AS DOUBLE)) OVER w AS OrderCount
  FROM dense
  WINDOW w AS ({pb} ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
wfeat AS (
  SELECT {kc} Date, CAST(Sales AS DOUBLE) AS Sales, CAST(Profit AS DOUBLE) AS Profit,
    CAST(Quantity AS DOUBLE) AS Quantity, CAST(OrderCount AS DOUBLE) AS OrderCount,
    sin(week(Date) * (2 * pi() / 52)) + 0.0 AS WoY_X, cos(week(Date) * (2 * pi() / 52)) + 0.0 AS WoY_Y,
    sin(month(Date) * (2 * pi() / 12)) + 0.0 AS Month_X, cos(month(Date) * (2 * pi() / 12)) + 0.0 AS Month_Y
  FROM weekly
),
dfeat AS (
  SELECT {kc} Date, Sales, Profit, Quantity, OrderCount,
    sin((isodow(Date) - 1) * (2 * pi() / 7)) + 0.0 AS DoW_X, cos((isodow(Date) - 1) * (2 * pi() / 7)) + 0.0 AS DoW_Y,
    sin(dayofyear(Date) * (2 * pi() / 365)) + 0.0 AS DoY_X, cos(dayofyear(Date) * (2 * pi() / 365)) + 0.0 AS DoY_Y
  FROM rolling
),
rows AS (
  SELECT {kc} 'weekly' AS Grain, Date,
    CASE WHEN Date < DATE '2016-01-01' THEN 'train' WHEN Date < DATE '2017-01-01' THEN 'valid' ELSE 'test' END AS Split,
    [Sales, Profit, Quantity, OrderCount, WoY_X, WoY_Y, Month_X, Month_Y] AS Raw
  FROM wfeat
  UNION ALL
  SELECT {kc} 'rolling' AS Grain, Date,
    CASE WHEN Date < DATE '2016-01-01' THEN 'train' WHEN Date < DATE '2017-01-01' THEN 'valid' ELSE 'test' END AS Split,
    [Sales, Profit, Quantity, OrderCount, DoW_X, DoW_Y, DoY_X, DoY_Y] AS Raw
  FROM dfeat
),
scaler AS (
  SELECT {kc} Grain, i AS Ordinal,
    CASE WHEN Grain = 'weekly'
      THEN ['Sales', 'Profit', 'Quantity', 'OrderCount', 'WoY_X', 'WoY_Y', 'Month_X', 'Month_Y'][i + 1]
      ELSE ['Sales', 'Profit', 'Quantity', 'OrderCount', 'DoW_X', 'DoW_Y', 'DoY_X', 'DoY_Y'][i + 1]
    END AS Feature,
    AVG(Raw[i + 1]) AS Mean,
    CASE WHEN STDDEV_POP(Raw[i + 1]) = 0 THEN 1.0 ELSE STDDEV_POP(Raw[i + 1]) END AS Scale
  FROM rows, range(8) AS t(i)
  WHERE Split = 'train'
  GROUP BY ALL
),
vectors AS (
  SELECT {kc} Grain, list(Mean ORDER BY Ordinal) AS means, list(Scale ORDER BY Ordinal) AS scales
  FROM scaler GROUP BY ALL
),
scaled AS (
  SELECT {rkc} r.Grain, r.Split, r.Date,
    list_transform(range(8), lambda i: (r.Raw[i + 1] - v.means[i + 1]) / v.scales[i + 1]) AS Features
  FROM rows r JOIN vectors v ON {rvj} r.Grain = v.Grain
),
samples AS (
  SELECT * FROM (
    SELECT {kc} Grain, Split, Date,
      CAST(list(Features) OVER ({pbg} ORDER BY Date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS FLOAT[][]) AS X,
      CAST(Features[1] AS FLOAT) AS y
    FROM scaled WHERE Grain = 'weekly'
  ) WHERE len(X) = 8
  UNION ALL
  SELECT * FROM (
    SELECT {kc} Grain, Split, Date,
      CAST(list(Features) OVER ({pbg} ORDER BY Date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS FLOAT[][]) AS X,
      CAST(Features[1] AS FLOAT) AS y
    FROM scaled WHERE Grain = 'rolling'
  ) WHERE len(X) = 14
),
naive AS (
  SELECT {skc} s.Grain, s.Date,
    CAST(s.y AS DOUBLE) * v.scales[1] + v.means[1] AS Actual,
    CAST(s.X[len(s.X)][1] AS DOUBLE) * v.scales[1] + v.means[1] AS Predicted
  FROM samples s JOIN vectors v ON {svj} s.Grain = v.Grain
  WHERE s.Split = 'test'
)
"""

_HISTOGRAM = """
hv_{name} AS (SELECT {kc} CAST(Sales AS DOUBLE) AS v FROM {source}),
hb_{name} AS (
  SELECT {kc}
    CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
    CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi
  FROM hv_{name} GROUP BY ALL
),
bins_{name} AS (
  SELECT {kc} lo, (hi - lo) / 30 AS w, b FROM hb_{name}, range(1, 31) AS t(b)
)
"""


def _fill(template: str, keys: Sequence[str], **extra) -> str:
    def cols(prefix=""):
        return "".join(f"{prefix}{k}, " for k in keys)

    def joins(a, b):
        return "".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k} AND " for k in keys)

    part = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return template.format(
        kc=cols(),
        dkc=cols("d."),
        rkc=cols("r."),
        skc=cols("s."),
        dsj=joins("d", "s"),
        rvj=joins("r", "v"),
        svj=joins("s", "v"),
        pb=part,
        pbg=f"PARTITION BY {''.join(k + ', ' for k in keys)}Grain, Split",
        **extra,
    )


def _histogram_sql(keys: Sequence[str], source: str) -> str:
    kc = "".join(f"{k}, " for k in keys)
    bkc = "".join(f"b.{k}, " for k in keys)
    hj = "".join(f"b.{k} IS NOT DISTINCT FROM h.{k} AND " for k in keys)
    ctes = _fill(_STUDY_CHAIN, keys) + "," + _HISTOGRAM.format(name="x", kc=kc, source=source)
    return (
        "WITH " + ctes + f"""
SELECT {bkc} CAST(b.b AS INTEGER) AS Bin, b.lo + (b.b - 1) * b.w AS Lo, b.lo + b.b * b.w AS Hi,
  CAST(COUNT(h.v) AS BIGINT) AS Count
FROM bins_x b LEFT JOIN hv_x h
  ON {hj} h.v >= b.lo + (b.b - 1) * b.w AND (h.v < b.lo + b.b * b.w OR b.b = 30)
GROUP BY ALL
"""
    )


def _study_sql(keys: Sequence[str], final: str) -> str:
    return "WITH " + _fill(_STUDY_CHAIN, keys) + "\n" + final


_KEYS = ["Region", "Category"]
_K = "Region, Category, "


# Company-wide daily totals of the study files.
COMPANY_DAILY_SALES_SQL = _study_sql([], "SELECT * FROM daily")
DAILY_SALES_SQL = _study_sql(_KEYS, "SELECT * FROM daily")
FILL_DAILY_GAPS_SQL = _study_sql(_KEYS, "SELECT * FROM dense")
WEEKLY_SALES_SQL = _study_sql(_KEYS, "SELECT * FROM weekly")
ROLLING_SALES_SQL = _study_sql(_KEYS, "SELECT * FROM rolling")
WEEKDAY_PROFILE_SQL = _study_sql(
    _KEYS,
    f"""SELECT {_K} CAST(isodow(Date) - 1 AS INTEGER) AS Weekday, strftime(Date, '%a') AS DayName,
  AVG(CAST(Sales AS DOUBLE)) AS MeanSales
FROM dense GROUP BY ALL""",
)
DESCRIBE_SERIES_SQL = _study_sql(
    _KEYS,
    "\nUNION ALL\n".join(
        f"""SELECT {_K} '{m}' AS Measure, CAST(COUNT(*) AS BIGINT) AS Count, AVG(CAST({m} AS DOUBLE)) AS Mean,
  STDDEV_SAMP(CAST({m} AS DOUBLE)) AS Std, MIN(CAST({m} AS DOUBLE)) AS Min,
  quantile_cont(CAST({m} AS DOUBLE), 0.25) AS Q1, quantile_cont(CAST({m} AS DOUBLE), 0.5) AS Median,
  quantile_cont(CAST({m} AS DOUBLE), 0.75) AS Q3, MAX(CAST({m} AS DOUBLE)) AS Max
FROM dense GROUP BY ALL"""
        for m in ["Sales", "Profit", "Quantity", "OrderCount"]
    ),
)
PROFIT_MARGIN_SQL = _study_sql(
    _KEYS,
    f"""SELECT {_K} CAST(SUM(Sales) AS DECIMAL(38,4)) AS TotalRevenue, CAST(SUM(Profit) AS DECIMAL(38,4)) AS TotalProfit,
  CASE WHEN SUM(Sales) <> 0 THEN 100.0 * CAST(SUM(Profit) AS DOUBLE) / CAST(SUM(Sales) AS DOUBLE) END AS MarginPct
FROM daily GROUP BY ALL""",
)
WEEKLY_SALES_HISTOGRAM_SQL = _histogram_sql(_KEYS, "weekly")
ROLLING_SALES_HISTOGRAM_SQL = _histogram_sql(_KEYS, "rolling WHERE Sales > 0")
SERIES_EXTENT_SQL = _study_sql(
    _KEYS,
    "\nUNION ALL\n".join(
        f"""SELECT {_K} '{g}' AS Grain, CAST(COUNT(*) AS BIGINT) AS Rows, MIN(Date) AS FirstDate, MAX(Date) AS LastDate
FROM {src} GROUP BY ALL"""
        for g, src in [("daily", "dense"), ("weekly", "weekly"), ("rolling", "rolling")]
    ),
)
WEEKLY_FEATURES_SQL = _study_sql(_KEYS, "SELECT * FROM wfeat")
DAILY_FEATURES_SQL = _study_sql(_KEYS, "SELECT * FROM dfeat")
SPLIT_BY_TIME_SQL = _study_sql(_KEYS, f"SELECT {_K} Grain, Date, Split FROM rows")
SPLIT_EXTENT_SQL = _study_sql(
    _KEYS,
    f"""SELECT {_K} Grain, Split, CAST(COUNT(*) AS BIGINT) AS Rows, MIN(Date) AS FirstDate, MAX(Date) AS LastDate
FROM rows GROUP BY ALL""",
)
FIT_SCALER_SQL = _study_sql(_KEYS, f"SELECT {_K} Grain, Feature, Mean, Scale FROM scaler")
STANDARDIZE_FEATURES_SQL = _study_sql(_KEYS, "SELECT * FROM scaled")
LOOKBACK_WINDOWS_SQL = _study_sql(_KEYS, "SELECT * FROM samples")
NAIVE_FORECAST_METRICS_SQL = _study_sql(
    _KEYS,
    f"""SELECT {_K} Grain, 'previous_value' AS Model, CAST(COUNT(*) AS BIGINT) AS Samples,
  AVG((Predicted - Actual) * (Predicted - Actual)) AS MSE,
  sqrt(AVG((Predicted - Actual) * (Predicted - Actual))) AS RMSE,
  AVG(abs(Predicted - Actual)) AS MAE
FROM naive GROUP BY ALL""",
)
