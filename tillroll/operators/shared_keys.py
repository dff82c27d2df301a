"""Rows whose key may occur in another table, found without shuffling them.

A bitmap of fixed size marks the hashes of the keys. It is small enough to send to all
workers however many keys there are; with very many, more rows pass that have none of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB
CHUNK_BITS = 15  # what bitmap_construct_agg holds


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def marked(df: DataFrame, keys: Sequence[str], hashes: DataFrame, name: str) -> DataFrame:
    """``df`` with the boolean ``name``: false only if the hash of its ``keys`` is not among ``hashes``
    (one column of ``key_hash``). Nulls are values like others."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS)
    chunks = hashes.select(F.shiftright(slot, CHUNK_BITS).alias("_chunk"), _place(slot).alias("_bit"))
    # At most 4,096 rows of 4 KB, as numbers of 64 bits, which are far cheaper to look up than bytes.
    bitmap = chunks.groupBy("_chunk").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    starts = F.sequence(F.lit(1), F.lit((1 << CHUNK_BITS) // 8), F.lit(8))
    words = F.transform(starts, lambda i: F.conv(F.hex(F.substring("_bits", i, F.lit(8))), 16, -10).cast("long"))
    bitmap = F.broadcast(bitmap.select("_chunk", words.alias("_words")))
    own = F.shiftrightunsigned(key_hash(keys), 64 - BITS)
    # The first byte of a word is its highest, the first bit of a byte its lowest.
    bit = _place(own).bitwiseXOR(F.lit(0b111000)).bitwiseAND(F.lit(63))
    is_set = F.getbit(F.get("_words", F.shiftright(_place(own), 6)), bit) == 1
    joined = df.join(bitmap, F.shiftright(own, CHUNK_BITS) == F.col("_chunk"), "left")
    return joined.select(*(df[c] for c in df.columns), F.coalesce(is_set, F.lit(False)).alias(name))


def _place(slot: Column) -> Column:
    return slot.bitwiseAND(F.lit((1 << CHUNK_BITS) - 1)).cast("int")
