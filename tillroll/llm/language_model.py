"""A bigram language model in a log-frequency Bloom filter.

Words and word pairs of the training documents are counted with Spark. The filter holds a
count as its logarithm: an n-gram seen c times is entered with the numbers 1 to
1 + floor(log2 c), and a reader probes 1, 2, 3 ... until one is missing. A pair's probability
is its count smoothed with that of the word alone.

The filter grows with the number of entries. One that is too large for a worker is split by
word into volumes: a pair is in that of its second word. The texts are scored with one volume
after the other, and each adds the terms of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.arrays import slices, words
from tillroll.session import cut_lineage, scratch_path, ship_library

END = np.uint64(xxh64_intdigest(b"\n"))  # no word holds a line break
PARTS, PART_BITS = 256, 20  # a volume has at least 256 parts of 2**20 bits, 32 MB
VOLUME_ENTRIES = 1 << 27  # for which a volume takes 128 MB
PROBES = 4
WORD_BITS = 0xFFF  # of a hash, which a pair has from its second word
SPARE_BITS = 8  # bits of the filter for each entry, at least
FREQUENT = 1_000_000  # words whose exact counts every worker gets


@dataclass
class LanguageModel:
    counts: DataFrame  # hash and exact count of every training word
    tokens: int
    distinct: int
    frequent: Broadcast  # hashes and counts of the most frequent words, sorted by hash
    counted: DataFrame  # hash and count of every word and pair
    volumes: int


def coded_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts the hashes of their words, with an end after each text, and
    how many there are up to each end."""
    for data, offsets in slices(texts):
        found, cuts = words(data, offsets)
        coded = found.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))
        codes = hashes[coded.indices.to_numpy(zero_copy_only=False)]
        yield np.insert(codes, cuts[1:], END), cuts[1:] + np.arange(1, len(cuts))


def pair_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of every word with the one before it; a text's first follows an end."""
    before = np.append(END, codes[:-1])
    mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ codes
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed & np.uint64(~WORD_BITS & (1 << 64) - 1) | codes & np.uint64(WORD_BITS)


def train(docs: DataFrame) -> LanguageModel:
    """Count all words and pairs of ``docs``. Null and empty texts are an end
    without words; without any document the model knows nothing."""
    spark = docs.sparkSession
    ship_library(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, _ in coded_texts(batch.column("text")):
                for size, hashes in ((1, codes), (2, pair_hashes(codes))):
                    found, times = np.unique(hashes, return_counts=True)
                    columns = [np.full(len(found), size, np.int32), found.view(np.int64), times.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "hash", "times"])

    grams = docs.select("text").mapInArrow(count, "size int, hash long, times long")
    counted = grams.groupBy("size", "hash").agg(F.sum("times").alias("times"))
    path = scratch_path(spark, "word-counts")
    counted.write.parquet(path)
    counted = spark.read.parquet(path)
    counts = counted.where("size = 1").select("hash", "times")
    tokens, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("times"), "hash").limit(FREQUENT).toArrow().sort_by("hash")
    frequent = spark.sparkContext.broadcast((top["hash"].to_numpy(), top["times"].to_numpy()))
    return LanguageModel(counts, tokens, distinct, frequent, counted, 1 + entries(with_levels(counted)) // VOLUME_ENTRIES)


def with_levels(counted: DataFrame) -> DataFrame:
    return counted.select("hash", (F.floor(F.log2("times") + 1e-9) + 1).cast("int").alias("level"))


def entries(levels: DataFrame) -> int:
    return levels.agg(F.sum("level")).first()[0] or 0


def build_filter(model: LanguageModel, volume: int) -> np.ndarray:
    """The bits of all parts of a volume, by part."""
    levels = with_levels(model.counted).where(F.col("hash").bitwiseAND(F.lit(WORD_BITS)) % model.volumes == volume)
    parts_needed = max(PARTS, 1 + (entries(levels) * SPARE_BITS >> PART_BITS))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            level = batch.column("level").to_numpy()
            part = part_of(hashes, parts_needed)
            for own in np.unique(part).tolist():
                bits = parts.setdefault(own, np.zeros(1 << PART_BITS, bool))
                mine, high = hashes[part == own], level[part == own]
                for number in range(1, int(high.max()) + 1):
                    for place in places(mine[high >= number], number):
                        bits[place] = True
        for own, bits in parts.items():
            packed = np.packbits(bits, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pylist([{"part": own, "bits": packed}])

    by_part = levels.repartition(F.shiftrightunsigned(F.shiftrightunsigned("hash", 32) * parts_needed, 32))
    out = np.zeros((parts_needed, 1 << PART_BITS >> 3), np.uint8)
    for row in by_part.mapInArrow(fill, "part long, bits binary").toLocalIterator():  # one row per part
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def places(hashes: np.ndarray, number: int) -> Iterator[np.ndarray]:
    """The bits within its part that hold each hash with ``number``."""
    mixed = (hashes + np.uint64(number)) * np.uint64(0x94D049BB133111EB)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield ((mixed + np.uint64(probe) * step) >> np.uint64(7)) & np.uint64((1 << PART_BITS) - 1)


def stored_counts(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The count of each hash as the filter tells it: 0, or the middle of its power of two.
    Repeated hashes are looked up once."""
    hashes, back = np.unique(hashes, return_inverse=True)
    part, level = part_of(hashes, len(bits)), np.zeros(len(hashes))
    alive, number = np.arange(len(hashes)), 1
    while len(alive):
        held = np.ones(len(alive), bool)
        for place in places(hashes[alive], number):
            held &= (bits[part[alive], place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        alive = alive[held]
        level[alive] = number
        number += 1
    return np.where(level > 0, np.where(level > 1, 1.5, 1.0) * 2.0 ** (level - 1), 0.0)[back]


def score_texts(docs: DataFrame, model: LanguageModel, strength: float = 200.0) -> DataFrame:
    """One row per document: doc_id, n_tokens (words and the end), n_known (tokens that occur in
    training), train_tokens, ``base_score`` (log10 probability by exact word counts alone) and
    ``score`` (log10 probability by the model).

    ``strength`` is how many words a pair's first word must have been seen with for its own
    counts to weigh as much as those of the single word. Null and empty texts have one token.
    Repeated rows are scored each."""
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    if model.volumes > 1:  # every volume must see the same row numbers
        path = scratch_path(spark, "numbered-texts")
        texts.write.parquet(path)
        texts = spark.read.parquet(path)
    total = model.tokens + 0.1 * (model.distinct + 1)
    scored = score_volume(texts, model, 0, strength, total)
    for volume in range(1, model.volumes):
        more = score_volume(texts, model, volume, strength, total).select("row", F.col("score").alias("more"))
        scored = cut_lineage(scored.join(more, "row").withColumn("score", F.col("score") + F.col("more")).drop("more"))
    # Words outside the frequent ones are looked up by a join; none are left if all are frequent.
    wanted = scored.select("row", F.explode("rest").alias("hash")).groupBy("row", "hash").agg(F.count("*").alias("uses"))
    looked = wanted.join(model.counts, "hash", "left").withColumn("times", F.coalesce("times", F.lit(0)))
    rare = looked.groupBy("row").agg(
        F.sum(F.when(F.col("times") > 0, F.col("uses")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("uses") * F.log10((F.col("times") + 0.1) / total)).alias("rare_base"),
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def score_volume(texts: DataFrame, model: LanguageModel, volume: int, strength: float, total: float) -> DataFrame:
    """Scores of ``texts`` (doc_id, text, row) as far as the words of one volume make them, and
    what the frequent words tell: n_known, ``base`` and the ``rest`` of the words."""
    context = texts.sparkSession.sparkContext
    frequent, volumes, bits = model.frequent, model.volumes, context.broadcast(build_filter(model, volume))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = frequent.value
        for batch in batches:
            done = 0
            for codes, ends in coded_texts(batch.column("text")):
                starts = np.append(0, ends[:-1])
                signed = codes.view(np.int64)
                at = np.minimum(np.searchsorted(known, signed), max(0, len(known) - 1))
                found = known[at] == signed if len(known) else np.zeros(len(codes), bool)
                base = np.where(found, np.log10(((times[at] if len(known) else 0) + 0.1) / total), 0.0)
                after_end = np.append(END, codes)  # the first text follows an end, too
                own = (after_end & np.uint64(WORD_BITS)) % np.uint64(volumes) == volume
                one = np.zeros(len(after_end))
                one[own] = stored_counts(bits.value, after_end[own])
                before = np.where(own, np.log10(one + strength), 0.0)[:-1]
                own, one, pair = own[1:], one[1:], np.zeros(len(codes))
                pair[own] = np.minimum(stored_counts(bits.value, pair_hashes(codes)[own]), one[own])
                smooth = np.where(own, np.log10(pair + strength * (one + 0.1) / total), 0.0) - before
                rest = np.flatnonzero(~found)
                owner = np.searchsorted(rest, np.append(starts, len(codes)))
                columns = [
                    batch.column("row").slice(done, len(ends)),
                    batch.column("doc_id").slice(done, len(ends)),
                    pa.array(ends - starts),
                    pa.array(np.add.reduceat(found, starts, dtype=np.int64)),
                    pa.array(np.add.reduceat(base, starts)),
                    pa.array(np.add.reduceat(smooth, starts)),
                    pa.ListArray.from_arrays(pa.array(owner, pa.int32()), pa.array(signed[rest])),
                ]
                done += len(ends)
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rest"])

    schema = "row long, doc_id long, n_tokens long, n_known long, base double, score double, rest array<long>"
    scored = cut_lineage(texts.mapInArrow(score, schema))
    bits.unpersist()
    return scored
