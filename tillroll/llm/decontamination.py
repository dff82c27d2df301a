"""Passages of benchmark items in training documents, copied or edited.

Runs of words of the items are seeds. A fixed-size bitmap of their hashes finds the places
of each document that may hold one; an exact join tells the items. A Smith-Waterman alignment
of words then scores the document's passage around its seeds against every item that it shares
a seed with, unless it holds too few of the item's words for the score. Equal passages are
aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.arrays import slices, words
from tillroll.session import cut_lineage, ship_library

BITMAP_BITS = 26
MATCH, MISMATCH, GAP = 2, -1, -1


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, given a hash of each word."""
    out = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size):
        out = (out ^ codes[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def seeds_of(texts: DataFrame, key: str, seed_words: int) -> DataFrame:
    """``key`` and ``seed`` for every run of words of ``texts``."""
    ship_library(texts.sparkSession)

    @F.arrow_udf("array<long>")
    def seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows = [run_hashes(codes, seed_words).view(np.int64) for codes, _, _ in _coded(column)]
            yield pa.array(rows, pa.list_(pa.int64()))

    return texts.select(key, F.explode(F.array_distinct(seeds("text"))).alias("seed"))


def _coded(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array, int]]:
    """For each text a hash of every word, the words of its slice and where its own begin."""
    for data, offsets in slices(texts):
        found, cuts = words(data, offsets)
        coded = found.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))
        codes = hashes[coded.indices.to_numpy(zero_copy_only=False)]
        for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield codes[first:last], found, first


def find_leaks(docs: DataFrame, items: DataFrame, seed_words: int = 4, min_score: float = 0.6) -> DataFrame:
    """One row for each document (doc_id) and benchmark item (item_id) it holds: ``score``, the
    alignment's share of a full match, and ``word``, the place where the passage begins.

    The case of A-Z and white space don't matter. With seeds of 4 words, a copy in which every fifth
    word is another is still found. Null and empty texts on either side match nothing, nor
    do items of fewer than ``seed_words`` words. Repeated rows give one result; the best
    passage counts."""
    spark = docs.sparkSession
    benchmark = items.where("text IS NOT NULL").groupBy("item_id").agg(F.max("text").alias("text"))
    item_seeds = cut_lineage(seeds_of(benchmark, "item_id", seed_words))
    span = benchmark.agg(F.max(F.size(F.split("text", r"\s+")))).first()[0] or 0
    slots = item_seeds.select(F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("slot")).distinct()
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    for batch in slots.toLocalIterator():  # never more than the bitmap has places
        bitmap[batch.slot] = True
    shared = spark.sparkContext.broadcast(np.packbits(bitmap, bitorder="little"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            rows = []
            for doc_id, (codes, found, first) in zip(batch.column("doc_id").to_pylist(), _coded(batch.column("text"))):
                runs = run_hashes(codes, seed_words)
                slot = runs >> np.uint64(64 - BITMAP_BITS)
                hits = np.flatnonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                for group in np.split(hits, np.flatnonzero(np.diff(hits) > span) + 1) if len(hits) else []:
                    start, stop = max(0, int(group[0]) - span), min(len(codes), int(group[-1]) + seed_words + span)
                    text = " ".join(found.slice(first + start, stop - start).to_pylist())
                    rows.append((doc_id, start, text, runs[group].view(np.int64)))
            columns = list(zip(*rows)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "word", "passage", "seeds"])

    source = docs.select(F.col("doc_id").cast("long"), "text")
    passages = cut_lineage(source.mapInArrow(scan, "doc_id long, word long, passage string, seeds array<long>").distinct())
    different = cut_lineage(passages.select("passage", "seeds").dropDuplicates(["passage"]).withColumn("number", F.monotonically_increasing_id()))
    placed = different.select("number", F.explode(F.array_distinct("seeds")).alias("seed"))
    met = placed.join(item_seeds, "seed").select("number", "item_id").distinct()
    pairs = met.join(different.drop("seeds"), "number").join(benchmark, "item_id")

    @F.arrow_udf("double")
    def aligned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            # As bytes, both sides have only A-Z lowered and are split at ASCII white space.
            scores = [score(a.encode().split(), b.encode().lower().split()) for a, b in zip(left.to_pylist(), right.to_pylist())]
            yield pa.array(scores, pa.float64())

    def score(passage: list[bytes], item: list[bytes]) -> float:
        held = set(passage)
        return align(passage, item) if sum(word in held for word in item) / len(item) >= min_score else 0.0

    scored = pairs.select("passage", "item_id", aligned("passage", "text").alias("score"))
    leaked = cut_lineage(scored.where(F.col("score") >= min_score))
    best = passages.drop("seeds").join(leaked, "passage").groupBy("doc_id", "item_id")
    return best.agg(F.max("score").alias("score"), F.max_by("word", F.struct("score", -F.col("word"))).alias("word"))


def align(passage: list, item: list) -> float:
    """Smith-Waterman score of the best local alignment, as a share of the whole item's."""
    if not item or not passage:
        return 0.0
    number = {word: i for i, word in enumerate(dict.fromkeys(item))}
    codes = np.array([number.get(word, -1) for word in passage])
    slope = GAP * np.arange(len(codes) + 1)
    row, best = np.zeros(len(codes) + 1, np.int64), 0
    for word in item:
        stepped = np.maximum(row + GAP, 0)
        stepped[1:] = np.maximum(stepped[1:], row[:-1] + np.where(codes == number[word], MATCH, MISMATCH))
        row = np.maximum.accumulate(stepped - slope) + slope  # gaps in the passage
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))
