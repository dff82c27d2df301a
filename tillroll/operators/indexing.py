"""Dense row numbers and surrogate keys.

``row_number()`` over an unpartitioned window moves every row into one task.
That is fine for a table whose size has a fixed bound (a calendar, a holiday
file) but not for facts or file listings that grow with the data.
:func:`dense_index` numbers rows 1..n in a given order with a range-partitioned
sort instead: each partition counts its rows, the (few) per-partition counts
become offsets, and every row adds its offset to its position in its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

_PART = "__part"
_MONO = "__mono"
_N = "__n"
_OFFSET = "__offset"


def dense_index(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: Column | int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ties in any order).

    Distributed: rows are range-partitioned on the order, sorted within each
    partition, and numbered from per-partition counts. The ranged rows are
    stored so that the counts and the numbering see the same partitions.
    ``start`` may be a literal or a column (such as the current maximum key
    joined in from a one-row table). With one of ``partitions``, one task sorts all rows and
    nothing is stored.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    if partitions == 1:
        return df.repartition(1).sortWithinPartitions(*order).withColumn(name, start_col.cast("long") + F.monotonically_increasing_id())
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
    )
    ranged = stored(ranged, "ranged-rows")
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N))
    # At most n_parts rows: a single-partition window here is bounded.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFFSET))
    position = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (start_col.cast("long") + F.col(_OFFSET) + position).cast("long"))
        .drop(_PART, _MONO, _OFFSET)
    )


def number_bounded(
    df: DataFrame, order: Sequence[Column | str], name: str, start: Column | int = 1
) -> DataFrame:
    """Row numbers for a table with a fixed size bound (calendar days, holiday rows).

    Uses one unpartitioned window; do not call it on data that grows.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1 + start_col).cast("int"))
