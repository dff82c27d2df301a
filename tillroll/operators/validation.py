"""Integrity checks: file layout and number formats, calendar range, holiday file,
primary and foreign keys.

A violation is a row, never an exception, so checks run distributed over all
lines and the caller decides what to reject. A sales file with any violation is
rejected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, day_name, parse_iso_date, parse_order_date
from tillroll.functions.files import LOADER_GLOB, matches_glob
from tillroll.functions.numbers import to_decimal, to_integer
from tillroll.schemas import LINE_FIELDS

# Target types of the numeric fields when a line is staged.
DECIMAL_FIELDS = {"sales": (10, 2), "discount": (5, 2), "profit": (10, 2)}


def line_violations(lines: DataFrame, calendar_start: str, calendar_end: str) -> DataFrame:
    """Every (SourceFile, RowID, Column, Code) violation of the given lines, by ``violations``."""
    found = violations(lines.columns, calendar_start, calendar_end)
    return listed_violations(lines.select(F.col("source_file").alias("SourceFile"), F.col("row_id").alias("RowID"), found.alias("Violations")))


def listed_violations(lines: DataFrame) -> DataFrame:
    """One row for each of the ``Violations`` of lines."""
    found = lines.select("SourceFile", "RowID", F.explode("Violations").alias("v"))
    return found.select("SourceFile", "RowID", "v.Column", "v.Code").distinct()


def violations(columns: Sequence[str], calendar_start: str, calendar_end: str) -> Column:
    """The (Column, Code) violations of a line with these ``columns``, as an array.

    Codes: ``width`` (text longer than the layout allows, in characters),
    ``number`` (quantity not digits or beyond int; an amount that is not a plain
    decimal or that overflows its decimal type once rounded to cents),
    ``calendar`` (a real order date outside the calendar bounds) and, for lines read
    from files, ``layout`` (column ``line``: not 21 fields, or a Row ID that is no number).
    Nulls and unreadable dates are not violations.
    """
    checks = []
    for name, _, width in LINE_FIELDS:
        checks.append((name, "width", F.length(F.col(name)) > width))
    checks.append(
        ("quantity", "number", F.col("quantity").isNotNull() & to_integer("quantity").isNull())
    )
    for name, (p, s) in DECIMAL_FIELDS.items():
        checks.append((name, "number", F.col(name).isNotNull() & to_decimal(name, p, s).isNull()))
    order_date = parse_order_date("order_date")
    checks.append(
        (
            "order_date",
            "calendar",
            order_date.isNotNull()
            & ((order_date < F.lit(calendar_start).cast("date")) | (order_date > F.lit(calendar_end).cast("date"))),
        )
    )
    if "malformed" in columns:
        checks.append(("line", "layout", F.col("malformed").isNotNull()))
    return F.filter(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("Column"), F.lit(code).alias("Code")))
                for col, code, cond in checks
            ]
        ),
        lambda v: v.isNotNull(),
    )


def loader_lines(lines: DataFrame) -> DataFrame:
    """Lines of the files the warehouse loader picks up (``sales*.csv``)."""
    return lines.where(matches_glob("source_file", LOADER_GLOB))


def validate_sales_files(lines: DataFrame, calendar_start: str, calendar_end: str) -> DataFrame:
    """Quarantine table: violations of the loader's files. A file with a row here is rejected."""
    return line_violations(loader_lines(lines), calendar_start, calendar_end)


def rejected_files(violations: DataFrame) -> DataFrame:
    return violations.select("SourceFile").distinct()


def validate_holidays(holidays: DataFrame) -> DataFrame:
    """Problems of the holiday file, one row per (HolidayDate, HolidayName, Problem).

    ``date`` when the date is not a real ``yyyy-MM-dd`` day (nothing else is then
    checked for that row); ``month``/``day``/``year`` when that field is not the
    date's part; ``weekday`` when the day name differs; ``repeated`` when the whole
    row occurs more than once. Two holidays on one date are fine.
    """
    d = parse_iso_date("holiday_date")

    def part_differs(field, part):
        value = to_integer(F.col(field), "int")
        return value.isNull() | (value != part)

    problems = F.when(
        d.isNull(), F.array(F.lit("date"))
    ).otherwise(
        F.filter(
            F.array(
                F.when(part_differs("month", F.month(d)), F.lit("month")),
                F.when(part_differs("day", F.dayofmonth(d)), F.lit("day")),
                F.when(part_differs("year", F.year(d)), F.lit("year")),
                F.when(~F.coalesce(F.col("week_day") == day_name(d), F.lit(False)), F.lit("weekday")),
            ),
            lambda v: v.isNotNull(),
        )
    )
    per_row = holidays.select(
        F.col("holiday_date").alias("HolidayDate"),
        F.col("holiday").alias("HolidayName"),
        F.explode(problems).alias("Problem"),
    )
    cols = [F.col(c) for c in holidays.columns]
    repeated = (
        holidays.groupBy(*cols)
        .count()
        .where(F.col("count") > 1)
        .select(
            F.col("holiday_date").alias("HolidayDate"),
            F.col("holiday").alias("HolidayName"),
            F.lit("repeated").alias("Problem"),
        )
    )
    return per_row.unionByName(repeated).distinct()


def duplicate_row_ids(lines: DataFrame) -> DataFrame:
    """Row numbers that occur on more than one line: how many lines, files and
    distinct contents (every column but the file, nulls equal) they have.

    A narrow first pass finds the repeated ids so that only their lines take
    part in the wider distinct counts.
    """
    content = [c for c in lines.columns if c != "source_file"]
    repeated_ids = lines.groupBy("row_id").count().where(F.col("count") > 1).select("row_id")
    dup_lines = lines.join(repeated_ids, "row_id", "left_semi")
    # Collapse identical lines before counting distinct contents and files.
    variants = dup_lines.groupBy(*content, "source_file").agg(F.count(F.lit(1)).alias("n"))
    return variants.groupBy(F.col("row_id").alias("RowID")).agg(
        F.sum("n").cast("long").alias("Lines"),
        F.countDistinct("source_file").cast("long").alias("Files"),
        F.countDistinct(F.struct(*[F.col(c) for c in content])).cast("long").alias("Variants"),
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null or occur more than once, with their count."""
    null_key = None
    for k in keys:
        term = F.col(k).isNull()
        null_key = term if null_key is None else null_key | term
    return df.groupBy(*keys).count().where((F.col("count") > 1) | null_key)


def check_foreign_key(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``key`` has no row in ``dim``; a null key passes."""
    return df.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")


def fact_date_key_orphans(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    return check_foreign_key(staged, calendar, "DateKey")


__all__ = [
    "check_foreign_key",
    "check_primary_key",
    "date_key",
    "duplicate_row_ids",
    "line_violations",
    "loader_lines",
    "rejected_files",
    "validate_holidays",
    "validate_sales_files",
]
