"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is 1 if more than half of the document's shingles have it
set in their hash. Documents whose fingerprints differ in at most ``radius`` bits are
linked, and linked documents form groups. Equal fingerprints are one node from the start,
so copies cost no comparison.

Two fingerprints within the radius agree on at least two of ``radius + 2`` blocks of bits,
whichever those are, so each node meets only those that share two blocks with it. Nodes that
meet are compared bit-sliced: bit k of all fingerprints lies in one plane, an XOR of
planes compares thousands of pairs at once, and carry-save counters add up the
differing bits until every pair is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.arrays import slices, words
from tillroll.llm.components import connected_components
from tillroll.session import cut_lineage, ship_library

BITS = 64
TILE = 20_000  # fingerprints with a common key that are compared in one task


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with a ``fingerprint`` column (long).

    Shingles are runs of ``shingle_words`` words, repeats included; a shorter text is one
    shingle, a text without words has fingerprint zero. Columns of ``docs`` are kept, one
    of the same name is replaced."""
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def majority(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(text_fingerprints(texts, shingle_words))

    return docs.withColumn("fingerprint", majority("text"))


def text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of every text as a signed 64-bit integer."""
    out = []
    for data, offsets in slices(texts):
        found, cuts = words(data, offsets)
        found = found.cast(pa.large_binary()).to_pylist()
        for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            own = found[first:last]
            if len(own) > shingle_words:
                shingles = list(map(b" ".join, zip(*(own[k:] for k in range(shingle_words)))))
            else:
                shingles = [b" ".join(own)]
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
            out.append(majority_bits(hashes) if own else 0)
    return np.array(out, np.uint64).view(np.int64)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of ``hashes``."""
    counts = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 8192):
        counts += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Every document with its ``fingerprint`` (long) and ``component_id``, the smallest
    doc_id of its group.

    Rows with a null doc_id link others like any row but never name a group; a group of such
    rows alone has a null component_id. Repeated rows stay repeated."""
    marked = cut_lineage(fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint"))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = nodes.join(connected_components(links(nodes, radius)).withColumnRenamed("node", "fingerprint"), "fingerprint")
    names = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(names, "component").select("fingerprint", "component_id")
    alone = nodes.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return marked.join(alone, "fingerprint").select("doc_id", "fingerprint", "component_id")


def block_keys(fingerprint: Column, radius: int) -> Column:
    """Array of keys, one for each two of ``radius + 2`` blocks of bits: the bits of both
    blocks with the rest cleared, mixed with which two they are."""
    cuts = [BITS * k // (radius + 2) for k in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = [x - (1 << BITS) if x >> (BITS - 1) else x for x in (a | b for a, b in combinations(masks, 2))]
    return F.array(*(F.xxhash64(F.lit(k), fingerprint.bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)))


def links(nodes: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that join all different fingerprints of ``nodes`` within ``radius``
    bits, directly or through others: of each set that shares a key, every one is linked
    with the smallest that it can reach in the set.

    A key that more than ``tile`` fingerprints share is dealt out in tiles, and every two of
    its tiles are a set of their own, so that no task has to hold more than two."""
    keyed = nodes.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), radius)).alias("key"))
    shared = keyed.groupBy("key").count().where(F.col("count") > tile)
    tiles = cut_lineage(shared.select("key", F.ceil(F.col("count") / tile).alias("tiles")))
    small, large = keyed, None
    if not tiles.isEmpty():
        small = keyed.join(tiles, "key", "left_anti").select("fingerprint", "key")
        own = F.pmod(F.xxhash64("fingerprint"), "tiles")
        dealt = keyed.join(tiles, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        large = dealt.select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.array([batch.column(c).to_numpy() for c in ("key", "fingerprint")])
            rows = np.concatenate([*held, rows], axis=1)
            # The last key may go on in the next batch.
            cut = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            held = [rows[:, cut:]]
            yield _linked(rows[:, :cut], radius)
        if held:
            yield _linked(held[0], radius)

    sets = small if large is None else small.union(large)
    by_key = sets.repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(compare, "a long, b long").distinct()


def _linked(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links among the fingerprints of each key; ``rows`` has key and fingerprint by key."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if rows.shape[1]:
        key, fingerprint = rows
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(begins, len(key)))
        group = np.arange(len(key))  # a row with a smaller number that each row is linked with, or itself
        # Sets of about the same size are compared together, smallest first.
        for low in 2 ** np.arange(1, 1 + int(size.max()).bit_length()):
            chosen = np.repeat((size >= low) & (size < 2 * low), size)
            at = np.flatnonzero(chosen)
            if not len(at):
                continue
            planes = bit_planes(fingerprint[at].view(np.uint64))
            for step in range(1, int(2 * low) - 1):
                if step >= len(at):
                    break
                near = np.flatnonzero(close_pairs(planes, len(at), step, radius))
                near = near[key[at[near]] == key[at[near + step]]]
                if len(near):  # most pairs of a large group are joined already
                    while (group != group[group]).any():
                        group = group[group]
                    near = near[group[at[near]] != group[at[near + step]]]
                for i, j in zip(at[near].tolist(), at[near + step].tolist()):
                    x, y = _root(group, i), _root(group, j)
                    low, high = (x, y) if fingerprint[x] <= fingerprint[y] else (y, x)
                    group[high] = low
        while (group != group[group]).any():
            group = group[group]
        joined = np.flatnonzero(fingerprint != fingerprint[group])
        a.append(fingerprint[group[joined]])
        b.append(fingerprint[joined])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _root(group: np.ndarray, i: int) -> int:
    while group[i] != i:
        group[i] = group[group[i]]
        i = group[i]
    return i


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Plane k has bit k of all fingerprints, 64 of them to a word, and one word to spare."""
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    columns = np.packbits(bits.T, axis=1, bitorder="little")
    room = 8 * (len(fingerprints) // 64 + 2)
    planes = np.zeros((BITS, room), np.uint8)
    planes[:, : columns.shape[1]] = columns
    return planes.view("<u8")


def close_pairs(planes: np.ndarray, count: int, step: int, radius: int) -> np.ndarray:
    """For each i, whether fingerprints i and i + ``step`` differ in at most ``radius`` bits."""
    skip, shift = step // 64, np.uint64(step % 64)
    width = (count - step + 63) // 64
    counters = [np.zeros(width, np.uint64) for _ in range((radius + 1).bit_length())]
    beyond = np.zeros(width, np.uint64)
    for k in range(BITS):
        ahead = planes[k, skip : skip + width] >> shift
        if shift:
            ahead = ahead | planes[k, skip + 1 : skip + 1 + width] << (np.uint64(64) - shift)
        carry = planes[k, :width] ^ ahead
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond |= carry | _above(counters, radius)
        if k % 8 == 7 and (beyond == np.uint64(2**64 - 1)).all():
            return np.zeros(count - step, bool)
    close = np.unpackbits((~beyond).astype("<u8").view(np.uint8), bitorder="little")
    return close[: count - step].astype(bool)


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the number that the counters hold, lowest bit first, is above ``radius``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            equal = equal & counters[i]
        else:
            above, equal = above | equal & counters[i], equal & ~counters[i]
    return above
