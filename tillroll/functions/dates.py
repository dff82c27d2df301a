"""Date parsing and calendar parts as JVM-side column expressions.

Three week conventions live side by side in the warehouse and the study:

* the calendar dimension numbers weeks US-style: week 1 holds 1 January and
  weeks start on Sunday (values 1..54), with Sunday = 1 .. Saturday = 7;
* the model features use ISO weeks (1..53) and Monday = 0 .. Sunday = 6;
* weekly series end on Sunday and are labelled by that Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import as_col

# Accepted order-date layouts: month/day/year with one- or two-digit month and
# day, or the ISO year-month-day form.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_order_date(text) -> Column:
    """Read ``M/d/yyyy`` or ``yyyy-MM-dd`` text as a date.

    Null when the text is null, has another layout or names no real day
    (``11/31/2017``, ``2/30/2016``); never raises.
    """
    c = as_col(text)
    return (
        F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def parse_iso_date(text) -> Column:
    """Read strict ``yyyy-MM-dd`` text as a date, null when it is not a real day."""
    c = as_col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")).otherwise(
        F.lit(None).cast("date")
    )


def date_key(date) -> Column:
    """``yyyyMMdd`` as an integer: year * 10000 + month * 100 + day."""
    d = as_col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def us_week(date) -> Column:
    """Week of the year where week 1 holds 1 January and weeks start on Sunday (1..54)."""
    d = as_col(date)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))  # Sunday = 1
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def us_weekday(date) -> Column:
    """Day of the week with Sunday = 1 .. Saturday = 7."""
    return F.dayofweek(as_col(date)).cast("int")


def day_name(date) -> Column:
    """Full English day name, such as ``Wednesday``."""
    return F.date_format(as_col(date), "EEEE")


def month_name(date) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(as_col(date), "MMMM")


def short_day_name(date) -> Column:
    """Three-letter English day name, ``Mon`` .. ``Sun``."""
    return F.date_format(as_col(date), "EEE")


def monday_weekday(date) -> Column:
    """Day of the week with Monday = 0 .. Sunday = 6."""
    return F.weekday(as_col(date)).cast("int")


def iso_week(date) -> Column:
    """ISO-8601 week number, 1..53."""
    return F.weekofyear(as_col(date)).cast("int")


def week_ending_sunday(date) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``date``."""
    d = as_col(date)
    return F.date_add(d, (F.lit(6) - F.weekday(d)).cast("int"))
