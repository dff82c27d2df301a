"""Bitmaps of fixed size that tell tasks which hashes a search may leave out."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB
CHUNK_BITS = 15


def hash_bitmap(hashes: DataFrame) -> Broadcast:
    """A bitmap in which the bit of each of ``hashes`` (one column of longs) is set, sent to all
    workers. Its size is fixed: with very many hashes more bits are set and fewer rows
    are left out, so callers use it to save work and never to decide."""
    column = F.col(hashes.columns[0])
    slot = F.shiftrightunsigned(column, 64 - BITS)
    chunks = hashes.select(F.shiftright(slot, CHUNK_BITS).alias("chunk"), slot.bitwiseAND(F.lit((1 << CHUNK_BITS) - 1)).alias("bit"))
    packed = chunks.groupBy("chunk").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros((1 << BITS - CHUNK_BITS, 1 << CHUNK_BITS - 3), np.uint8)
    for row in packed.toLocalIterator():  # never more than 4,096 rows of 4 KB
        bitmap[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap.ravel())
