"""Lines that arrive late or again: delays per file, re-sent corrections, and every line in the
version that was delivered last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_order_date
from tillroll.functions.files import LOADER_GLOB, matches_glob
from tillroll.functions.numbers import to_decimal
from tillroll.operators.shared_keys import key_hash, marked
from tillroll.session import stored

RESEND_GLOB = "sales*_resend.csv"


def late_line_report(lines: DataFrame, landed: DataFrame, days: int = 7) -> DataFrame:
    """Per landed file how many lines came more than ``days`` days after their order date, how
    late, and which share of them came after their month had ended.

    Lines are first counted per file and date, so a large file is no large task."""
    counted = lines.groupBy("source_file", parse_order_date("order_date").alias("ordered")).agg(F.count("*").alias("n"))
    landed_on = F.to_utc_timestamp("landed_at", F.current_timezone()).cast("date")
    joined = landed.select("file_name", "landed_at", landed_on.alias("landed_on")).join(
        counted, F.col("file_name") == F.col("source_file"), "left"
    )
    delay = F.date_diff("landed_on", "ordered")
    late = F.when(delay > days, F.col("n"))
    missed = F.trunc("landed_on", "month") > F.trunc("ordered", "month")
    zero = F.lit(0).cast("long")
    return joined.groupBy(F.col("file_name").alias("FileName"), F.col("landed_at").alias("LandedAt")).agg(
        F.coalesce(F.sum("n"), zero).alias("Lines"),
        F.coalesce(F.sum(F.when(F.col("ordered").isNotNull(), F.col("n"))), zero).alias("DatedLines"),
        F.coalesce(F.sum(late), zero).alias("LateLines"),
        (F.sum(late * delay) / F.sum(late)).alias("MeanDaysLate"),
        F.max(F.when(delay > days, delay)).alias("MaxDaysLate"),
        (F.sum(late * missed.cast("int")) / F.sum(late)).alias("MissedMonthShare"),
    )


def resend_corrections(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Lines of re-sent files whose sales or profit differ from those of the first file that
    held the same row number, with both values. Text that is no plain number counts as null."""
    values = lines.where(matches_glob("source_file", LOADER_GLOB)).select(
        F.col("row_id").alias("RowID"),
        F.col("source_file").alias("SourceFile"),
        to_decimal("sales", 38, 4).alias("Sales"),
        to_decimal("profit", 38, 4).alias("Profit"),
    )
    files = landed.select(F.col("file_name").alias("SourceFile"), "landed_at")
    values = values.join(files, "SourceFile")
    again = values.where(matches_glob("SourceFile", RESEND_GLOB))
    held = values.join(again.select("RowID").distinct(), "RowID", "left_semi")
    first = held.groupBy("RowID").agg(F.min(F.struct("landed_at", "SourceFile"))["SourceFile"].alias("FirstFile"))
    old = held.select("RowID", F.col("SourceFile").alias("FirstFile"), F.col("Sales").alias("OldSales"), F.col("Profit").alias("OldProfit"))
    new = again.select("RowID", "SourceFile", F.col("Sales").alias("NewSales"), F.col("Profit").alias("NewProfit"))
    both = new.distinct().join(first, "RowID").where("SourceFile <> FirstFile").join(old.distinct(), ["RowID", "FirstFile"])
    return (
        both.where("NOT (OldSales <=> NewSales AND OldProfit <=> NewProfit)")
        .select("SourceFile", "RowID", "FirstFile", "OldSales", "NewSales", "OldProfit", "NewProfit")
        .distinct()
    )


def current_lines(staged: DataFrame, landed: DataFrame) -> DataFrame:
    """For every RowID the different lines of the file that landed last among those that hold it.

    Ties in landing time go to the greater file name; a file that is not listed landed before
    all others. Taking the same lines again, or in another order, changes nothing. Only lines
    whose RowID occurs more than once are shuffled."""
    hashes = staged.groupBy("RowID").count().where("count > 1").select(key_hash(["RowID"]).alias("hash"))
    tagged = marked(staged, ["RowID"], stored(hashes, "repeated-rows"), "_repeated")
    once = tagged.where("NOT _repeated").drop("_repeated")
    return once.unionByName(latest_versions(stored(tagged.where("_repeated").drop("_repeated"), "repeated-lines"), landed))


def latest_versions(staged: DataFrame, landed: DataFrame) -> DataFrame:
    files = landed.select(F.col("file_name").alias("SourceFile"), "landed_at")
    holders = staged.select("RowID", "SourceFile").distinct().join(files, "SourceFile", "left")
    # Nulls are the smallest values of a struct's field.
    last = holders.groupBy("RowID").agg(F.max(F.struct("landed_at", "SourceFile"))["SourceFile"].alias("SourceFile"))
    return staged.join(last, ["RowID", "SourceFile"], "left_semi").distinct()
