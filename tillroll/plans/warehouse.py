"""Warehouse jobs: the full load, its checks and reports.

Each ``*_job`` function takes a SparkSession and a folder holding the input
tables (``order_lines``, ``landed_files``, ``holiday_dates``) and returns a
DataFrame. Jobs that only compute read the inputs and plan the whole load as
one set of DataFrames; jobs that keep tables write them below a warehouse root
in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import dimensions, loading, reports, summaries, validation
from tillroll.operators.files import loader_files, order_landing_files
from tillroll.operators.staging import stage_lines, stage_sales
from tillroll.plans.store import Warehouse
from tillroll.schemas import WAREHOUSE_TABLES
from tillroll.session import cut_lineage, scratch_path
from tillroll.sources.tables import Inputs, read_inputs

# Calendar bounds of the warehouse.
CALENDAR_START = "2014-01-01"
CALENDAR_END = "2018-12-31"


def flagged_calendar(spark: SparkSession, holidays: DataFrame, start: str, end: str) -> DataFrame:
    return dimensions.flag_holidays(dimensions.build_calendar(spark, start, end), holidays)


def plan_full_load(
    spark: SparkSession,
    inputs: Inputs,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    order: str = "name",
    numbered: bool = True,
) -> tuple[loading.LoadPlan, DataFrame]:
    """Plan a load of every loader file into an empty warehouse.

    Returns the plan and the flagged calendar it uses. Facts have a SalesKey only
    if ``numbered``.
    """
    calendar = flagged_calendar(spark, inputs.holiday_dates, start, end)
    files = loader_files(inputs.landed_files, order)
    plan = loading.plan_batch(inputs.order_lines, files, calendar, start, end, numbered=numbered)
    return plan, calendar


def replaced(wh: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """The table with ``df`` as its new contents, published in one step."""
    wh.replace(table, df)
    return wh.read(table)


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"), schemas=RUN_LOG_SCHEMAS)


def store_violations(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """Keep the violations of all loader files as the quarantine table."""
    return replaced(wh, "load_quarantine", validation.validate_sales_files(inputs.order_lines, CALENDAR_START, CALENDAR_END))


def store_calendar(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """Replace the calendar dimension with one that has its holiday flags set."""
    return replaced(wh, "dim_time", flagged_calendar(wh.spark, inputs.holiday_dates, CALENDAR_START, CALENDAR_END))


def store_categories(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """Add the pairs that the category dimension lacks; stored keys never change."""
    calendar = flagged_calendar(wh.spark, inputs.holiday_dates, CALENDAR_START, CALENDAR_END)
    known = wh.read("dim_category") if wh.exists("dim_category") else None
    plan = loading.plan_batch(
        inputs.order_lines, loader_files(inputs.landed_files, "name"), calendar, CALENDAR_START, CALENDAR_END, known, numbered=False
    )
    return replaced(wh, "dim_category", cut_lineage(plan.categories))


def store_monthly_summary(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """Overwrite the monthly summary with that of a full load."""
    plan, calendar = plan_full_load(wh.spark, inputs, numbered=False)
    return replaced(wh, "agg_monthly_sales", summaries.monthly_sales(plan.new_facts, calendar, plan.categories))


def store_category_summary(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """Overwrite the category summary with that of a full load."""
    plan, _ = plan_full_load(wh.spark, inputs, numbered=False)
    return replaced(wh, "agg_category_sales", summaries.category_sales(plan.new_facts, plan.categories))


# -- computed views of one full load ------------------------------------------


def validate_sales_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout, number and calendar violations of every loader file."""
    return store_violations(fresh_warehouse(spark), read_inputs(spark, tables_dir))


def stage_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of every accepted loader file."""
    inputs = read_inputs(spark, tables_dir)
    return stage_sales(inputs.order_lines, CALENDAR_START, CALENDAR_END)


def unparsed_order_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines that load without a date key (missing or impossible date)."""
    staged = stage_sales_job(spark, tables_dir)
    return staged.where(F.col("DateKey").isNull()).select("SourceFile", "RowID", "OrderDate")


def build_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension between the warehouse bounds, flags cleared."""
    return dimensions.build_calendar(spark, CALENDAR_START, CALENDAR_END)


def flag_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar with its holiday flags set from the holiday file."""
    return store_calendar(fresh_warehouse(spark), read_inputs(spark, tables_dir))


def validate_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the holiday file."""
    return validation.validate_holidays(read_inputs(spark, tables_dir).holiday_dates)


def duplicate_row_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key check on the source row number across all lines."""
    return validation.duplicate_row_ids(read_inputs(spark, tables_dir).order_lines)


def order_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder with each loader's match and order."""
    return order_landing_files(read_inputs(spark, tables_dir).landed_files)


def new_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category dimension after a full load."""
    return store_categories(fresh_warehouse(spark), read_inputs(spark, tables_dir))


def load_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of a full load into an empty warehouse, computed without writing."""
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir))
    return plan.new_facts.select(*loading.FACT_COLUMNS)


def replayed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines a full load skips because an earlier file stored their key."""
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir))
    return plan.replays(plan.new_facts)


def load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file run log of a full load."""
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    return plan.audit


def agg_monthly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary of a full load."""
    return store_monthly_summary(fresh_warehouse(spark), read_inputs(spark, tables_dir))


def approx_monthly_order_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders per monthly-summary group."""
    plan, calendar = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    return summaries.approx_monthly_order_count(plan.new_facts, calendar, plan.categories)


def agg_category_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category summary of a full load."""
    return store_category_summary(fresh_warehouse(spark), read_inputs(spark, tables_dir))


def report_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    return reports.report_kpis(plan.new_facts)


def report_category_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    return reports.report_category_breakdown(plan.new_facts, plan.categories)


def report_holiday_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    return reports.report_holiday_sales(plan.new_facts)


def report_monthly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_monthly_trend(agg_monthly_sales_job(spark, tables_dir))


def report_subcategory_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_subcategory_rank(agg_category_sales_job(spark, tables_dir))


def load_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the holiday file as the holiday dimension (twice, to show a re-run
    replaces rather than appends) and read it back."""
    inputs = read_inputs(spark, tables_dir)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    for _ in range(2):
        wh.replace("dim_holiday", dimensions.holiday_dimension(inputs.holiday_dates))
    return wh.read("dim_holiday")


# -- the load that keeps tables ------------------------------------------------


def prepare_warehouse(
    wh: Warehouse, holidays: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Clear staging, replace the holiday dimension, build the calendar if it is
    empty and set its holiday flags (replaced in one step). Returns the stored
    calendar."""
    spark = wh.spark
    # Tables that a load replaces anyway need no empty first version.
    for table in ["fact_sales", "dim_category"]:
        if not wh.exists(table):
            wh.create(table)
    wh.truncate("staging_sales")
    wh.replace("dim_holiday", dimensions.holiday_dimension(holidays))
    calendar = wh.read("dim_time")
    if calendar.limit(1).count() == 0:
        calendar = dimensions.build_calendar(spark, start, end)
    wh.replace("dim_time", dimensions.flag_holidays(calendar, holidays))
    return wh.read("dim_time")


def load_files(
    wh: Warehouse,
    lines: DataFrame,
    files: DataFrame,
    calendar: DataFrame,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    line_order: str | None = None,
) -> loading.LoadPlan:
    """Load the given files (``SourceFile, LoadOrder``) on top of the stored
    categories and facts.

    Violations are checked for every line before anything is written; rejected
    files are kept in the quarantine table (added to earlier ones) and load
    nothing. Then new categories, then the new facts after their foreign-key
    check, each published in one step. Facts of a file are numbered by row number, or by
    the column ``line_order`` of ``lines``.
    """
    existing_categories = wh.read("dim_category")
    existing_facts = wh.read("fact_sales") if wh.append_versions("fact_sales") else None
    plan = loading.plan_batch(
        lines,
        files,
        calendar,
        start,
        end,
        existing_categories,
        existing_facts,
        next_key=next_sales_key(wh),
        line_order=line_order,
    )
    if plan.rejected.limit(1).count() > 0:
        quarantine = wh.read("load_quarantine").unionByName(plan.violations).distinct()
        wh.replace("load_quarantine", cut_lineage(quarantine))
    if plan.new_categories.limit(1).count() > 0:
        wh.replace("dim_category", plan.categories)
    append_facts(wh, plan.new_facts, calendar)
    return plan


def append_facts(wh: Warehouse, facts: DataFrame, calendar: DataFrame) -> None:
    """Append numbered facts, if there are any and the calendar has all their days.

    The load's largest SalesKey rides on its commit marker, so the next
    load numbers on from it without scanning the fact table."""
    days = F.broadcast(calendar.select("DateKey", F.lit(True).alias("_day")))
    no_day = F.col("DateKey").isNotNull() & F.col("_day").isNull()
    wh.append("fact_sales", facts.join(days, "DateKey", "left"), ["DateKey", "SalesKey"], "SalesKey", no_day)


def next_sales_key(wh: Warehouse) -> int:
    """First free SalesKey from the loads' commit tags; if a visible load carries no tag,
    the stored keys are scanned."""
    tags = wh.append_tags("fact_sales")
    if any(t is None for t in tags):
        return (wh.read("fact_sales").agg(F.max("SalesKey")).first()[0] or 0) + 1
    return max(tags, default=0) + 1


def refresh_summaries(wh: Warehouse, calendar: DataFrame) -> None:
    """Rewrite both summary tables from all stored facts."""
    facts = wh.read("fact_sales")
    categories = wh.read("dim_category")
    wh.replace("agg_monthly_sales", summaries.monthly_sales(facts, calendar, categories), tag=last_load(wh))
    wh.replace("agg_category_sales", summaries.category_sales(facts, categories))


def last_load(wh: Warehouse) -> int:
    """Id of the newest load of facts, 0 if there is none."""
    loads = wh.append_versions("fact_sales")
    return loads[-1] if loads else 0


def load_warehouse(
    spark: SparkSession,
    inputs: Inputs,
    root: str,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    order: str = "name",
) -> DataFrame:
    """Load every loader file into the warehouse at ``root`` and refresh the summaries.

    Steps, published together when all are complete, so that a load that fails leaves every
    table as it was: clear staging; replace the holiday
    dimension; build the calendar if it is empty and set its holiday flags;
    validate every file and keep the violations as a quarantine table (rejected
    files load nothing); add new categories; append the new facts after checking
    their foreign keys; rewrite both summaries and the run log; clear staging.
    All files are planned together, with the same result as taking them one at
    a time (see :mod:`tillroll.operators.loading`). Running it again over the
    same files changes no table. Returns the fact table.
    """
    wh = Warehouse(spark, root, schemas=RUN_LOG_SCHEMAS)
    with wh.together():
        calendar = prepare_warehouse(wh, inputs.holiday_dates, start, end)
        files = loader_files(inputs.landed_files, order)
        plan = load_files(wh, inputs.order_lines, files, calendar, start, end)
        refresh_summaries(wh, calendar)
        wh.replace("load_audit", plan.audit)
        wh.truncate("staging_sales")
    return wh.read("fact_sales")


RUN_LOG_SCHEMAS = {
    # Violations of rejected files, and the per-file log of the last load.
    "load_quarantine": T.StructType(
        [
            T.StructField("SourceFile", T.StringType()),
            T.StructField("RowID", T.LongType()),
            T.StructField("Column", T.StringType()),
            T.StructField("Code", T.StringType()),
        ]
    ),
    "load_audit": T.StructType(
        [
            T.StructField("FileName", T.StringType()),
            T.StructField("LoadOrder", T.IntegerType()),
            T.StructField("Status", T.StringType()),
            T.StructField("LinesRead", T.LongType()),
            T.StructField("FactsAdded", T.LongType()),
            T.StructField("LinesReplayed", T.LongType()),
            T.StructField("LinesNoCategory", T.LongType()),
            T.StructField("NullDateKeys", T.LongType()),
        ]
    ),
}


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create the seven empty tables below ``root``, dropping earlier contents.

    Returns ``TableName, ColumnCount, RowCount`` read back from the tables.
    """
    wh = Warehouse(spark, root)
    for table in WAREHOUSE_TABLES:
        wh.create(table)
    counts = wh.row_counts(list(WAREHOUSE_TABLES))
    widths = spark.createDataFrame(
        [(t, len(wh.read(t).columns)) for t in WAREHOUSE_TABLES], "TableName string, ColumnCount int"
    )
    return widths.join(counts, "TableName").select("TableName", "ColumnCount", "RowCount")


def reset_warehouse(spark: SparkSession, root: str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Empty every table but staging and rebuild the calendar with flags cleared.

    Key numbering restarts at 1 on the next load. Returns the row counts.
    """
    wh = Warehouse(spark, root)
    for table in ["dim_holiday", "dim_category", "fact_sales", "agg_monthly_sales", "agg_category_sales"]:
        wh.create(table)
    wh.replace("dim_time", dimensions.build_calendar(spark, start, end))
    return wh.row_counts(list(WAREHOUSE_TABLES))


def load_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load into a fresh warehouse; returns the stored facts."""
    return load_warehouse(spark, read_inputs(spark, tables_dir), scratch_path(spark, "warehouse"))


def verify_load_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every table after a full load into a fresh warehouse."""
    root = scratch_path(spark, "warehouse")
    load_warehouse(spark, read_inputs(spark, tables_dir), root)
    return Warehouse(spark, root).row_counts(list(WAREHOUSE_TABLES))


def create_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the empty tables in a fresh warehouse (the input tables give only
    the line layout, which the fixed schemas already hold)."""
    return create_warehouse(spark, scratch_path(spark, "warehouse"))


def reset_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then reset, a fresh warehouse; returns the counts after the reset."""
    root = scratch_path(spark, "warehouse")
    load_warehouse(spark, read_inputs(spark, tables_dir), root)
    return reset_warehouse(spark, root)


__all__ = [name for name in dir() if name.endswith("_job")] + [
    "create_warehouse",
    "load_files",
    "load_warehouse",
    "plan_full_load",
    "prepare_warehouse",
    "refresh_summaries",
    "reset_warehouse",
    "stage_lines",
]
