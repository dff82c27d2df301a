"""Dimensions: calendar, holidays and product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    date_key,
    day_name,
    month_name,
    parse_iso_date,
    us_week,
    us_weekday,
)
from tillroll.functions.numbers import to_integer
from tillroll.operators.indexing import dense_index, number_bounded


def date_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``FullDate``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("FullDate")
    )


def build_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """The calendar dimension between two bounds, all holiday flags cleared."""
    return date_range(spark, start, end).select(
        date_key("FullDate").alias("DateKey"),
        "FullDate",
        F.year("FullDate").alias("Year"),
        F.month("FullDate").alias("Month"),
        us_week("FullDate").alias("Week"),
        us_weekday("FullDate").alias("DayOfWeek"),
        day_name("FullDate").alias("DayName"),
        month_name("FullDate").alias("MonthName"),
        F.lit(False).alias("IsHoliday"),
    )


def holiday_days(holidays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct holiday dates that fall inside the calendar (``FullDate``).

    Bounded by the number of calendar days, which makes it safe to broadcast.
    """
    bounds = calendar.agg(F.min("FullDate").alias("lo"), F.max("FullDate").alias("hi"))
    days = holidays.select(parse_iso_date("holiday_date").alias("FullDate")).where(F.col("FullDate").isNotNull())
    return (
        days.join(F.broadcast(bounds), (F.col("FullDate") >= F.col("lo")) & (F.col("FullDate") <= F.col("hi")))
        .select("FullDate")
        .distinct()
    )


def flag_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Turn the flag on for every day that equals some holiday date; it never turns off.

    Holidays sharing a date, or a repeated holiday row, still give one row per day.
    """
    hit = holiday_days(holidays, calendar).withColumn("_hit", F.lit(True))
    return (
        calendar.join(F.broadcast(hit), "FullDate", "left")
        .withColumn("IsHoliday", F.col("IsHoliday") | F.coalesce(F.col("_hit"), F.lit(False)))
        .select(*calendar.columns)
    )


def holiday_dimension(holidays: DataFrame) -> DataFrame:
    """The holiday file as the holiday dimension.

    Date parts stay as given even when they contradict the date. Keys follow
    the date, then the name by code point. The holiday file has a fixed size,
    so one window numbers it.
    """
    typed = holidays.select(
        parse_iso_date("holiday_date").alias("HolidayDate"),
        F.col("holiday").alias("HolidayName"),
        F.col("week_day").alias("WeekDay"),
        to_integer("month").alias("Month"),
        to_integer("day").alias("Day"),
        to_integer("year").alias("Year"),
    )
    keyed = number_bounded(typed, [F.col("HolidayDate").asc_nulls_first(), F.col("HolidayName").asc_nulls_first()], "HolidayKey")
    return keyed.select("HolidayKey", "HolidayDate", "HolidayName", "WeekDay", "Month", "Day", "Year")


def new_categories(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Category pairs not yet in the dimension, with their new keys.

    ``staged`` holds ``Category, SubCategory, LoadOrder``. A pair's key follows
    the first file it occurs in; pairs first seen in one file are numbered by
    Category, then SubCategory (code point, nulls first). Keys continue after
    the largest existing key, and existing keys never change. Pairs compare
    exactly and a null matches a null.
    """
    firsts = staged.groupBy("Category", "SubCategory").agg(F.min("LoadOrder").alias("FirstLoad"))
    start = 1
    if existing is not None:
        e = existing.select(F.col("Category").alias("_c"), F.col("SubCategory").alias("_s"))
        firsts = firsts.join(
            e,
            F.col("Category").eqNullSafe(F.col("_c")) & F.col("SubCategory").eqNullSafe(F.col("_s")),
            "left_anti",
        )
        top = existing.agg(F.max("CategoryKey")).first()[0]
        start = (top or 0) + 1
    keyed = dense_index(
        firsts,
        [F.col("FirstLoad"), F.col("Category").asc_nulls_first(), F.col("SubCategory").asc_nulls_first()],
        "CategoryKey",
        start=start,
    )
    return keyed.select(F.col("CategoryKey").cast("int"), "Category", "SubCategory")
