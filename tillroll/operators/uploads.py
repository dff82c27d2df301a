"""Raw text lines of uploaded sales files: split into fields, checked, and kept or rejected by
file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_integer
from tillroll.schemas import STAGING_RENAMES

AMOUNTS = {"Sales", "Quantity", "Discount", "Profit"}

# A comma and the field after it: quoted up to a comma or the line's end, or without a quote first.
FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|(?!")[^,]*+)'


def split_upload_lines(lines: DataFrame) -> DataFrame:
    """``LineID, FileName, LineNo, Problem``, the 21 fields of a sales line, and its text as
    ``Line``. Headers and empty lines are left out.

    ``Problem`` is ``quote`` for a quoted field that isn't closed or goes on after its end,
    ``fields`` for another number of fields than 21, ``row_id`` for a first field that is no
    whole number, else null. Lines with a problem have no fields."""
    found = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD), F.lit(1))
    read = F.aggregate("found", F.lit(0), lambda n, field: n + F.length(field) + 1)
    plain = F.transform(
        "found",
        lambda x: F.when(x.startswith('"'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x),
    )
    row_id = to_integer(F.get("fields", F.lit(0)), "long")
    problem = (
        F.when(read != F.length("line") + 1, "quote")
        .when(F.size("found") != len(STAGING_RENAMES), "fields")
        .when(row_id.isNull(), "row_id")
    )
    split = lines.where("line_no <> 1 AND line <> ''").withColumn("found", found).withColumn("fields", plain).withColumn("Problem", problem)
    names = [new for _, new in STAGING_RENAMES]
    sound = F.col("Problem").isNull()
    return split.select(
        F.col("line_id").alias("LineID"),
        F.col("file_name").alias("FileName"),
        F.col("line_no").alias("LineNo"),
        "Problem",
        F.when(sound, row_id).alias(names[0]),
        *(F.when(sound, F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(names) if i),
        F.col("line").alias("Line"),
    )


def mark_rejected_files(split: DataFrame) -> DataFrame:
    """``split`` with ``FileRejected``: whether any line of the file has a problem."""
    bad = split.where("Problem IS NOT NULL").select("FileName", F.lit(True).alias("rejected")).distinct()
    marked = split.join(bad, "FileName", "left").withColumn("FileRejected", F.coalesce("rejected", F.lit(False)))
    return marked.select("LineID", "FileName", "LineNo", "Problem", "FileRejected", *split.columns[4:])


def as_sales_lines(split: DataFrame) -> DataFrame:
    """Split lines in the layout of landed ones, so that the same checks and the same load take them.

    Empty amounts become null, other empty fields stay empty text. ``malformed`` holds a line's
    problem, ``line_id`` its place among all uploaded lines."""
    fields = (F.nullif(F.col(new), F.lit("")) if new in AMOUNTS else F.col(new) for _, new in STAGING_RENAMES)
    return split.select(
        *(field.alias(old) for field, (old, _) in zip(fields, STAGING_RENAMES)),
        F.col("FileName").alias("source_file"),
        F.col("Problem").alias("malformed"),
        F.col("LineID").alias("line_id"),
    )
