"""Typing of order lines: the warehouse's staging rows and the study's measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, parse_order_date
from tillroll.functions.files import STUDY_GLOB, matches_glob
from tillroll.functions.numbers import to_decimal, to_integer
from tillroll.operators.validation import loader_lines, rejected_files, validate_sales_files
from tillroll.schemas import STAGING_RENAMES


def stage_lines(lines: DataFrame, keep: tuple[Column | str, ...] = ()) -> DataFrame:
    """Rename and type raw lines as staging rows plus ``DateKey`` and ``SourceFile``.

    Text stays as given (no trimming, nulls kept); amounts are rounded half away
    from zero to cents; quantity becomes an int. ``DateKey`` is null when the
    order date is missing or names no real day. ``keep`` names further columns of
    ``lines`` to pass on.
    """
    cols = []
    for old, new in STAGING_RENAMES:
        if old == "row_id":
            cols.append(F.col(old).cast("long").alias(new))
        elif old in ("sales", "profit"):
            cols.append(to_decimal(old, 10, 2).alias(new))
        elif old == "discount":
            cols.append(to_decimal(old, 5, 2).alias(new))
        elif old == "quantity":
            cols.append(to_integer(old, "int").alias(new))
        else:
            cols.append(F.col(old).alias(new))
    cols.append(date_key(parse_order_date("order_date")).alias("DateKey"))
    cols.append(F.col("source_file").alias("SourceFile"))
    return lines.select(*cols, *keep)


def accepted_lines(lines: DataFrame, violations: DataFrame) -> DataFrame:
    """Loader-file lines whose file has no violation."""
    rejected = rejected_files(violations).withColumnRenamed("SourceFile", "source_file")
    return loader_lines(lines).join(rejected, "source_file", "left_anti")


def stage_sales(lines: DataFrame, calendar_start: str, calendar_end: str) -> DataFrame:
    """Staging rows of every accepted loader file; repeated lines stay repeated."""
    violations = validate_sales_files(lines, calendar_start, calendar_end)
    return stage_lines(accepted_lines(lines, violations))


def study_lines(lines: DataFrame) -> DataFrame:
    """The forecasting study's input: every line of the regular chunk files.

    No validation and no warehouse rounding: amounts are exact decimals, a value
    that is not a plain number counts as null, and lines without a real order
    date are left out. Returns ``region, category, Date, order_id`` and the
    measures ``sales, profit, quantity``.
    """
    return (
        lines.where(matches_glob("source_file", STUDY_GLOB))
        .select(
            "region",
            "category",
            "order_id",
            parse_order_date("order_date").alias("Date"),
            to_decimal("sales", 28, 4).alias("sales"),
            to_decimal("profit", 28, 4).alias("profit"),
            to_integer("quantity", "long").alias("quantity"),
        )
        .where(F.col("Date").isNotNull())
    )
