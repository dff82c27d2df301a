"""The landing folder: which loader picks up which file, and in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.files import LOADER_GLOB, STUDY_GLOB, matches_glob
from tillroll.operators.indexing import dense_index


def loader_files(landed: DataFrame, order: str = "name") -> DataFrame:
    """Files the warehouse loader takes, with their 1-based ``LoadOrder``.

    ``order='name'`` is the batch load's order (file name by code point);
    ``order='arrival'`` is the stream's order (landing time, then name).
    Returns ``SourceFile, LandedAt, LoadOrder``.
    """
    files = landed.select(
        F.col("file_name").alias("SourceFile"), F.col("landed_at").alias("LandedAt")
    ).where(matches_glob("SourceFile", LOADER_GLOB))
    keys = ["SourceFile"] if order == "name" else ["LandedAt", "SourceFile"]
    return dense_index(files, keys, "LoadOrder").withColumn("LoadOrder", F.col("LoadOrder").cast("int"))


def order_landing_files(landed: DataFrame) -> DataFrame:
    """Every landed file with the loaders that match it and its place in each order.

    ``NameOrder`` is the batch loader's order, ``ArrivalOrder`` the stream's;
    both are null for files the loader does not match.
    """
    base = landed.select(
        F.col("file_name").alias("FileName"),
        F.col("landed_at").alias("LandedAt"),
        matches_glob("file_name", LOADER_GLOB).alias("LoaderMatch"),
        matches_glob("file_name", STUDY_GLOB).alias("StudyMatch"),
    )
    by_name = loader_files(landed, "name").select(
        F.col("SourceFile").alias("FileName"), F.col("LoadOrder").alias("NameOrder")
    )
    by_arrival = loader_files(landed, "arrival").select(
        F.col("SourceFile").alias("FileName"), F.col("LoadOrder").alias("ArrivalOrder")
    )
    return (
        base.join(by_name, "FileName", "left")
        .join(by_arrival, "FileName", "left")
        .select("FileName", "LandedAt", "LoaderMatch", "StudyMatch", "NameOrder", "ArrivalOrder")
    )
