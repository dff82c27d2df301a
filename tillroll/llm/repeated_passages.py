"""Passages that occur twice or more in a corpus, found by a radix sort of its suffixes.

Every place of a text begins a suffix, and two suffixes that agree in their first ``length`` bytes
are a repeated passage. The sort takes the most significant digits first, drops suffixes that
are alone in their group after each pass, and stops at ``length`` bytes: what is left in groups
then are exactly the repeated passages. A digit is a hash of a quarter of the length.

The first pass deals the suffixes out to tasks. Its digit is the smallest digit that begins within
the passage, which equal passages have in common and neighbouring ones mostly share, so that
whole stretches of text travel instead of single suffixes; those whose digit occurs only once
in the corpus stay where they are. The other passes run within a task. A group too large for
one task is dealt out again by single suffixes, which are counted before they meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import binary_array, gather, in_bitmap, mixed, slices, text_bytes
from tillroll.llm.bitmaps import hash_bitmap
from tillroll.session import scratch_path, ship_library

PLACE = "doc_id long, hash long, start int"
SPAN = "doc_id long, hash long, start int, stop int"


def widened(values: np.ndarray, count: int, combine: Callable) -> np.ndarray:
    """``combine`` over every ``count`` neighbours, by doubling. Where stretches overlap, values go
    in twice."""
    size = 1
    while size < count:
        step = min(size, count - size)
        values = combine(values[:-step], values[step:]) if step < len(values) else values[:0]
        size += step
    return values


def digits(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the quarter of ``length`` bytes that begins at every place."""
    return widened(data.astype(np.uint64), -(-length // 4), mixed)


def leading_digits(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All digits; the smallest one within the passage at every place; and whether the passage ends
    within its text."""
    every = digits(data, length)
    least = widened(every, length - -(-length // 4) + 1, np.minimum)
    inside = np.zeros(len(least) + 1, np.int64)
    whole = np.maximum(np.diff(offsets) - length + 1, 0)
    long_enough = whole > 0
    np.add.at(inside, offsets[:-1][long_enough], 1)
    np.add.at(inside, (offsets[:-1] + whole)[long_enough], -1)
    return every, least, np.cumsum(inside[:-1]) > 0


def digit_counts(texts: DataFrame, length: int) -> DataFrame:
    """``digit`` and ``times`` (the places that it has) of the leading digits of all passages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in slices(batch.column("text")):
                every, least, inside = leading_digits(data, offsets, length)
                # A digit leads if it is the smallest of a passage around it.
                reach = len(every) - len(least)
                around = np.concatenate([np.zeros(reach, np.uint64), np.where(inside, least, 0), np.zeros(reach, np.uint64)])
                leads = widened(around, reach + 1, np.maximum) == every
                found, times = np.unique(every[leads & (every > 0)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["digit", "times"])

    counted = texts.select("text").mapInArrow(count, "digit long, times long")
    return stored(counted.groupBy("digit").agg(F.sum("times").alias("times")).where("times > 1"), "digit-counts")


def stretches(batch: pa.RecordBatch, length: int, wanted: np.ndarray, unwanted: np.ndarray | None) -> Iterator[tuple]:
    """Neighbouring passages of the same leading digit, if its bit is in ``wanted`` and not in
    ``unwanted``: for each slice its bytes and digits, and the row, place in it, number of
    passages and digit of each stretch, with where it begins in the slice."""
    done = 0
    for data, offsets in slices(batch.column("text")):
        every, least, inside = leading_digits(data, offsets, length)
        begins = np.append(True, least[1:] != least[:-1])[: len(least)]
        begins[offsets[:-1][offsets[:-1] < len(least)]] = True
        begins[1:] |= inside[1:] != inside[:-1]
        start = np.flatnonzero(begins)
        count = np.diff(np.append(start, len(least)))
        used = inside[start] & in_bitmap(wanted, least[start])
        if unwanted is not None:
            used &= ~in_bitmap(unwanted, least[start])
        start, count = start[used], count[used]
        row = np.searchsorted(offsets, start, "right") - 1
        yield data, every, done + row, start - offsets[row], count, least[start], start
        done += len(offsets) - 1


def in_one_task(texts: DataFrame, length: int, repeated: Broadcast, crowded: Broadcast | None) -> DataFrame:
    """Spans of repeated passages whose leading digit is not ``crowded``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, _, row, place, count, digit, start in stretches(batch, length, repeated.value, crowded and crowded.value):
                sizes = count + length - 1
                columns = [
                    pa.array(digit.view(np.int64)),
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("hash").take(pa.array(row)),
                    pa.array(place.astype(np.int32)),
                    binary_array(gather(data, start, sizes), np.append(0, np.cumsum(sizes))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["digit", "doc_id", "hash", "start", "text"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            digit = batch.column("digit").to_numpy()
            # The last digit may go on in the next batch.
            cut = int(np.searchsorted(digit, digit[-1])) if len(digit) else 0
            if cut:
                yield repeated_spans(pa.Table.from_batches([*held, batch.slice(0, cut)]), length)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield repeated_spans(pa.Table.from_batches(held), length)

    dealt = texts.mapInArrow(deal, f"digit long, {PLACE}, text binary")
    return dealt.repartition("digit").sortWithinPartitions("digit").mapInArrow(sort, SPAN)


def repeated_spans(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The parts of stretches that repeated passages cover; ``rows`` has whole groups of a digit."""
    rows = rows.combine_chunks()
    data, offsets = text_bytes(rows["text"].combine_chunks())
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    places = np.arange(counts.sum()) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    group = np.repeat(np.unique(rows["digit"].to_numpy(), return_inverse=True)[1], counts)
    found = radix_sort(digits(data, length), places, group, length)
    first = np.append(True, np.diff(found) > 1)[: len(found)]
    row = np.searchsorted(offsets, found, "right") - 1
    first[1:] |= row[1:] != row[:-1]
    begins, ends = found[first], found[np.append(first[1:], True)[: len(found)]]
    row = row[first]
    start = rows["start"].to_numpy()[row] + begins - offsets[row]
    columns = [
        rows["doc_id"].combine_chunks().take(pa.array(row)),
        rows["hash"].combine_chunks().take(pa.array(row)),
        pa.array(start.astype(np.int32)),
        pa.array((start + ends - begins + length).astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "hash", "start", "stop"])


def radix_sort(every: np.ndarray, places: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Those of ``places`` whose first ``length`` bytes begin another suffix of the same group, too."""
    width = -(-length // 4)
    for depth in (0, width, 2 * width, length - width):
        digit = every[places + depth]
        order = np.lexsort((digit, group))
        digit, group, places = digit[order], group[order], places[order]
        begins = np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1]))[: len(places)]
        together = ~(begins & np.append(begins[1:], True)[: len(places)])
        group, places = np.cumsum(begins)[together], places[together]
    return np.sort(places)


def by_single_suffixes(texts: DataFrame, length: int, crowded: Broadcast) -> DataFrame:
    """Spans of repeated passages whose leading digit is ``crowded``."""
    width = -(-length // 4)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, every, row, place, count, _, start in stretches(batch, length, crowded.value, None):
                at = np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)
                code = every[at]
                for depth in (width, 2 * width, length - width):
                    code = mixed(code, every[at + depth])
                ends = pa.array(np.append(0, np.cumsum(count)).astype(np.int32))
                columns = [
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("hash").take(pa.array(row)),
                    pa.array(place.astype(np.int32)),
                    pa.ListArray.from_arrays(ends, pa.array(code.view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "hash", "start", "suffixes"])

    every = stored(texts.mapInArrow(suffixes, f"{PLACE}, suffixes array<long>"), "suffixes")
    again = every.select(F.explode("suffixes").alias("suffix")).groupBy("suffix").count().where("count > 1")
    single = every.select("doc_id", "hash", "start", F.posexplode("suffixes").alias("further", "suffix"))
    found = single.join(again, "suffix", "left_semi").withColumn("start", F.col("start") + F.col("further"))
    return found.select("doc_id", "hash", "start", (F.col("start") + length).alias("stop"))


def cut_out(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """What is left of each text without its ``spans``, and these joined where they touch."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    spans = spans.fill_null([])
    owner = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy(zero_copy_only=False))
    start, stop = (spans.flatten().field(c).to_numpy() + offsets[owner] for c in ("start", "stop"))
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, stop, -1)
    kept = np.cumsum(depth[:-1]) == 0
    edges = np.append(True, kept[1:] != kept[:-1])[: len(kept)]
    edges[offsets[:-1][lengths > 0]] = True
    begins = np.flatnonzero(edges)
    ends = np.append(begins[1:], len(kept))
    removed = ~kept[begins]
    begins, ends = begins[removed], ends[removed]
    row = np.searchsorted(offsets[1:], begins, "right")
    places = [pa.array((x - offsets[row]).astype(np.int32)) for x in (begins, ends)]
    cuts = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
    left = binary_array(data[kept], np.append(0, np.cumsum(kept))[offsets])
    joined = pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(places, ["start", "stop"]))
    return pa.StructArray.from_arrays([left, joined], ["kept", "removed"])


def copies_and_first(texts: DataFrame) -> tuple[DataFrame, Broadcast]:
    """Spans of all of every text (doc_id, hash, text) that occurs twice or more, and a bitmap of the
    hashes of one row of each text. The passages of copies are repeated whatever else there is, so
    one of them stands for all in the search."""
    # Three numbers together tell texts apart.
    rows = texts.select("doc_id", "hash", F.crc32("text").alias("check"), F.octet_length("text").alias("stop"))
    rows = stored(rows, "text-hashes")
    same = ["hash", "check", "stop"]
    groups = rows.groupBy(*same).agg(F.min(row_hash()).alias("first"), F.count("*").alias("times"))
    copies = rows.join(groups.where("times > 1").select(*same), same, "left_semi")
    return copies.select("doc_id", "hash", F.lit(0).alias("start"), "stop"), hash_bitmap(groups.select("first"))


def row_hash() -> Column:
    return F.xxhash64("hash", "doc_id")


def in_set(hashes: Column, bitmap: Broadcast) -> Column:
    """Whether the bit of a hash is set."""

    @F.arrow_udf("boolean")
    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(in_bitmap(bitmap.value, batch.to_numpy().view(np.uint64)))

    return test(hashes)


def stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_repeated_passages(docs: DataFrame, length: int = 400, crowd: int = 20_000) -> DataFrame:
    """``docs`` with ``kept``, the bytes of its text outside repeated passages, and ``removed``, the
    spans (``start``, ``stop``, in bytes) between them.

    A passage is ``length`` bytes that also begin anywhere else, in the same text or another; all
    of its occurrences go. Passages never cross texts. Repeated rows repeat their whole text.
    Null and empty texts keep nothing and lose nothing. Other columns stay; one named
    ``kept`` or ``removed`` is replaced. One task sorts all passages around up to ``crowd`` places
    of a digit, for which it takes about half a gigabyte; more are sorted by single suffixes over
    many tasks."""
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("hash"), "text")
    texts = texts.where(F.octet_length("text") >= length)
    copies, first = copies_and_first(texts)

    different = texts.where(in_set(row_hash(), first))
    counted = digit_counts(different, length)
    repeated = hash_bitmap(counted.select("digit"))
    large = counted.where(F.col("times") > crowd).select("digit")
    crowded = None if large.isEmpty() else hash_bitmap(large)
    spans = in_one_task(different, length, repeated, crowded).union(copies)
    if crowded is not None:
        spans = spans.union(by_single_suffixes(different, length, crowded))
    found = stored(spans.groupBy("doc_id", "hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "repeated-spans")

    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: int, stop: int>>>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for whole, own in batches:
            yield cut_out(whole, own)

    # Only texts that may have lost something travel to their spans.
    touched = in_set(F.xxhash64(F.xxhash64("text"), F.col("doc_id").cast("long")), hash_bitmap(found.select(row_hash())))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("kept", "removed")]
    whole = F.coalesce("text", F.lit("")).cast("binary").alias("kept")
    untouched = docs.where(~touched).select(*columns, whole, F.expr("CAST(array() AS array<struct<start: int, stop: int>>)").alias("removed"))
    own, found = docs.where(touched).alias("own"), found.alias("found")
    same = F.col("own.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("own.text") == F.col("found.hash"))
    joined = own.join(found, same, "left").select("own.*", cut("own.text", "found.spans").alias("_cut"))
    return untouched.union(joined.select(*columns, "_cut.kept", "_cut.removed"))
