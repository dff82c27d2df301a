"""Analyses on top of the load: customers, sub-categories that sell together, days around holidays,
late and corrected lines, study against warehouse sales, and uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.files import matches_glob
from tillroll.operators import corrections, customers, holidays, reconciliation, sketches, uploads, variants
from tillroll.operators.files import loader_files
from tillroll.operators.indexing import dense_index
from tillroll.operators.staging import accepted_lines, stage_lines
from tillroll.operators.validation import rejected_files, validate_sales_files
from tillroll.plans.store import Warehouse
from tillroll.plans.warehouse import (
    CALENDAR_END,
    CALENDAR_START,
    RUN_LOG_SCHEMAS,
    last_load,
    load_files,
    load_warehouse,
    plan_full_load,
    refresh_summaries,
    replaced,
)
from tillroll.schemas import STAGED_LINE
from tillroll.session import cut_lineage, scratch_path
from tillroll.sources.tables import read_inputs


def customer_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest customers of every month and region after a full load."""
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    return customers.customer_concentration(plan.new_facts)


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who buy again, by month of their first purchase, after a full load."""
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    return customers.customer_retention(plan.new_facts)


def subcategory_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-categories that share orders, after a full load."""
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    return customers.subcategory_affinity(plan.new_facts, plan.categories)


def late_line_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late lines of every landed file."""
    inputs = read_inputs(spark, tables_dir)
    return corrections.late_line_report(inputs.order_lines, inputs.landed_files)


def resend_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent lines with other sales or profit than before."""
    inputs = read_inputs(spark, tables_dir)
    return corrections.resend_corrections(inputs.order_lines, inputs.landed_files)


def merge_current_lines(wh: Warehouse, staged: DataFrame, landed: DataFrame) -> DataFrame:
    """Bring the table ``current_sales`` up to date with further staged lines and return it."""
    merged = corrections.current_lines(wh.read("current_sales").unionByName(staged), landed)
    wh.replace("current_sales", merged)
    return wh.read("current_sales")


def merge_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as last delivered: the table after the first deliveries, then updated with the
    re-sent files."""
    inputs = read_inputs(spark, tables_dir)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), schemas={"current_sales": STAGED_LINE})
    rejected = cut_lineage(rejected_files(validate_sales_files(inputs.order_lines, CALENDAR_START, CALENDAR_END)))
    staged = stage_lines(accepted_lines(inputs.order_lines, rejected))
    resent = matches_glob("SourceFile", corrections.RESEND_GLOB)
    merge_current_lines(wh, staged.where(~resent), inputs.landed_files)
    return merge_current_lines(wh, staged.where(resent), inputs.landed_files)


def load_upload_files(lines: DataFrame, root: str) -> DataFrame:
    """Split uploaded lines, store those of sound files below ``root``/staging and those with a
    problem, with their text, below ``root``/quarantine. Returns all lines with their verdict."""
    split = cut_lineage(uploads.mark_rejected_files(uploads.split_upload_lines(lines)))
    split.where(~F.col("FileRejected")).drop("Problem", "FileRejected", "Line").write.parquet(f"{root}/staging")
    broken = split.where("Problem IS NOT NULL").select("LineID", "FileName", "LineNo", "Problem", "Line")
    broken.write.parquet(f"{root}/quarantine")
    return split.drop("Line")


def load_upload_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the uploaded files, split and checked."""
    lines = spark.read.parquet(f"{tables_dir}/upload_lines.parquet")
    return load_upload_files(lines, scratch_path(spark, "uploads"))


def load_uploads_to_warehouse(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Take uploaded files, given as text ``lines``, into a loaded warehouse. Returns the new facts.

    The files go through the checks and the rules of landed ones, by name; a file with a damaged
    line is rejected like one that breaks the layout. Facts of a file are numbered in the order of
    its lines. All tables are published together, and a second run adds nothing."""
    sales = cut_lineage(uploads.as_sales_lines(uploads.split_upload_lines(lines)))
    names = sales.select(F.col("source_file").alias("SourceFile")).distinct()
    files = dense_index(names, ["SourceFile"], "LoadOrder").withColumn("LoadOrder", F.col("LoadOrder").cast("int"))
    before = last_load(wh)
    with wh.together():
        calendar = wh.read("dim_time")
        plan = load_files(wh, sales, files, calendar, line_order="line_id")
        if last_load(wh) > before:
            refresh_summaries(wh, calendar)
        wh.replace("load_audit", plan.audit)
        wh.truncate("staging_sales")
    return wh.read_loads("fact_sales", before, last_load(wh))


def load_uploads_to_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that the uploaded files add to a warehouse with all landed files."""
    root = scratch_path(spark, "warehouse")
    load_warehouse(spark, read_inputs(spark, tables_dir), root)
    lines = spark.read.parquet(f"{tables_dir}/upload_lines.parquet")
    return load_uploads_to_warehouse(Warehouse(spark, root, schemas=RUN_LOG_SCHEMAS), lines)


def holiday_uplift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales on the days around each holiday against ordinary days, after a full load."""
    inputs = read_inputs(spark, tables_dir)
    plan, calendar = plan_full_load(spark, inputs, numbered=False)
    return holidays.holiday_uplift(plan.new_facts, calendar, inputs.holiday_dates)


def reconcile_study_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales of the forecasting study and of a full load, with the gap split by cause."""
    inputs = read_inputs(spark, tables_dir)
    rejected = cut_lineage(rejected_files(validate_sales_files(inputs.order_lines, CALENDAR_START, CALENDAR_END)))
    return reconciliation.reconcile_study_sales(inputs.order_lines, loader_files(inputs.landed_files), rejected)


def name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of one name that split its sales, after a full load."""
    plan, _ = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    return variants.name_variants(plan.new_facts, plan.categories)


def order_count_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders of any period, region and category, from one stored summary by month."""
    plan, calendar = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), schemas={"order_sketches": sketches.ORDER_SKETCHES})
    return sketches.order_counts(replaced(wh, "order_sketches", sketches.order_sketches(plan.new_facts, calendar, plan.categories)))


def price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical prices and discounts by month and year, from one stored summary by month."""
    plan, calendar = plan_full_load(spark, read_inputs(spark, tables_dir), numbered=False)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), schemas={"price_sketches": sketches.PRICE_SKETCHES})
    return sketches.price_quantiles(replaced(wh, "price_sketches", sketches.price_sketches(plan.new_facts, calendar, plan.categories)))


def stale_holiday_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose holiday entered the calendar after they were stored."""
    inputs = read_inputs(spark, tables_dir)
    plan, _ = plan_full_load(spark, inputs)
    return holidays.stale_holiday_flags(plan.new_facts, inputs.landed_files, holidays.holiday_versions(inputs.holiday_dates))
