"""The loader's inputs as Parquet tables: order lines, the landing-folder listing
and the holiday file, one table each in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Inputs:
    order_lines: DataFrame
    landed_files: DataFrame
    holiday_dates: DataFrame


def read_inputs(spark: SparkSession, tables_dir: str, holidays: str | None = None) -> Inputs:
    """The input tables of a folder, with the holiday table from elsewhere if ``holidays`` names it."""
    base = tables_dir.rstrip("/")
    return Inputs(
        order_lines=spark.read.parquet(f"{base}/order_lines.parquet"),
        landed_files=spark.read.parquet(f"{base}/landed_files.parquet"),
        holiday_dates=spark.read.parquet(holidays or f"{base}/holiday_dates.parquet"),
    )
