"""Phrases whose words stand together far more often than their parts would by chance.

The words of a text are a walk through a de Bruijn graph: a node is a run of words, and the
edge that leaves it adds the next. Only the longest runs are counted, one at every word, and
what passes through a node gives the counts of shorter phrases: a phrase occurs as often as the
longest runs that begin with it, which are shorter where a piece of text ends. A phrase all of
whose occurrences go on to the same next word, or come from the same one before, lies on
an unbranched path and is part of the longer phrase.

Runs stop at words and pairs of words too rare for any phrase, which are found first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import hashed, in_bitmap, mixed, runs, slices
from tillroll.llm.bitmaps import hash_bitmap
from tillroll.session import scratch_path, ship_library

SLICE = 8_000_000  # bytes of text whose counts are added up before they leave a task
SEPARATORS = np.isin(np.arange(256), np.frombuffer(b" \t.,;:!?\n\x0b\x0c\r", np.uint8))
ENDS = SEPARATORS & ~np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


def word_walks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of ``batch`` (lang, text) its languages and different words, which of
    both stands at every word, a hash of the two, and whether the next word is in the same piece."""
    langs = batch.column("lang").dictionary_encode()
    lang_hashes = hashed(langs.dictionary)[1]
    done = 0
    for data, offsets in slices(batch.column("text"), SLICE):
        found, starts = runs(data, offsets, ~SEPARATORS[data])
        distinct, hashes, picks = hashed(found)
        text = np.searchsorted(offsets, starts, "right") - 1
        lang = langs.indices.to_numpy(zero_copy_only=False)[done + text]
        ended = np.append(0, np.cumsum(ENDS[data]))[starts]
        goes_on = np.append((text[1:] == text[:-1]) & (ended[1:] == ended[:-1]), False)[: len(starts)]
        yield langs.dictionary, distinct, lang, picks, mixed(hashes[picks], lang_hashes[lang]), goes_on
        done += len(offsets) - 1


def pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of every word with the next; the last has none."""
    return np.append(mixed(hashes[:-1], hashes[1:]), np.uint64(0))[: len(hashes)]


def stored_counts(grams: DataFrame, name: str) -> DataFrame:
    """``times`` added up for every other column, stored once."""
    path = scratch_path(grams.sparkSession, name)
    keys = [c for c in grams.columns if c != "times"]
    grams.groupBy(*keys).agg(F.sum("times").alias("times")).write.parquet(path)
    return grams.sparkSession.read.parquet(path)


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``hash`` and ``times`` of every word of ``texts`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for langs, _, lang, _, hashes, _ in word_walks(batch):
                found, first, times = np.unique(hashes, return_index=True, return_counts=True)
                columns = [langs.take(pa.array(lang[first])), pa.array(found.view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "hash", "times"])

    return stored_counts(texts.mapInArrow(count, "lang string, hash long, times long"), "word-counts")


def frequent_pairs(texts: DataFrame, frequent: Broadcast, min_count: int) -> DataFrame:
    """``hash`` of every pair of frequent words that occurs often enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, _, hashes, goes_on in word_walks(batch):
                often = in_bitmap(frequent.value, hashes)
                both = goes_on & often & np.append(often[1:], False)[: len(often)]
                found, times = np.unique(pairs(hashes)[both], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["hash", "times"])

    counted = texts.mapInArrow(count, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
    return counted.where(F.col("times") >= min_count).select("hash")


def longest_runs(texts: DataFrame, frequent: Broadcast, linked: Broadcast, max_words: int) -> DataFrame:
    """``lang``, ``run`` (words joined by spaces) and ``times`` of the longest run of up to
    ``max_words`` words at every frequent word; a run goes on along frequent pairs only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for langs, distinct, lang, picks, hashes, goes_on in word_walks(batch):
                at = np.flatnonzero(in_bitmap(frequent.value, hashes))
                steps = goes_on & in_bitmap(linked.value, pairs(hashes))
                code, length, alive = hashes[at], np.ones(len(at), np.int64), np.ones(len(at), bool)
                for k in range(1, max_words):
                    alive = alive & steps[np.minimum(at + k - 1, len(steps) - 1)]
                    more = np.flatnonzero(alive)
                    code[more] = mixed(code[more], hashes[at[more] + k])
                    length[more] += 1
                _, first, times = np.unique(code, return_index=True, return_counts=True)
                words, spans = distinct.to_pylist(), zip(at[first].tolist(), (at + length)[first].tolist())
                order = picks.tolist()
                texts_of = [" ".join([words[i] for i in order[a:b]]) for a, b in spans]
                columns = [langs.take(pa.array(lang[at[first]])), pa.array(texts_of, pa.string()), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "times"])

    return stored_counts(texts.mapInArrow(count, "lang string, run string, times long"), "word-runs")


def first_words(phrase: Column | str, count: Column | int) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), count if isinstance(count, Column) else F.lit(count))


def phrase_counts(runs_of_words: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``times`` of every phrase that occurs often enough: all
    longest runs that begin with it pass through it."""
    size = F.size(F.split("run", " "))
    passed = runs_of_words.select("lang", "run", "times", F.explode(F.sequence(F.lit(1), size)).alias("words"))
    phrases = passed.select("lang", first_words(F.col("run"), F.col("words")).alias("phrase"), "words", "times")
    return stored_counts(phrases, "phrase-counts").where(F.col("times") >= min_count)


def weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with their count ``a``, the cut that scores lowest, the counts
    ``l`` and ``r`` of its parts, all words ``n`` of the language and the ``score``."""
    whole = phrases.where("words > 1").select("lang", "phrase", F.col("times").alias("a"), "words")
    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", first_words(F.col("phrase"), F.col("cut")))
    cuts = cuts.withColumn("right", first_words(F.col("phrase"), F.col("cut") - F.col("words")))
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
    # Products of counts pass 64 bits.
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", wide["a"] * 1000 * wide["n"], wide["l"] * wide["r"])
    lowest = scored.withColumn("score", score).groupBy("lang", "phrase", "words", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    )
    return lowest.select("lang", "phrase", "words", "a", "n", "lowest.score", "lowest.l", "lowest.r")


def parts_of_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``a`` of phrases that occur only inside one longer phrase. A longer
    phrase of the same count has one of the same count with a single word more."""
    longer = phrases.where("words > 2")
    inner = [
        longer.select("lang", first_words(F.col("phrase"), k).alias("phrase"), F.col("times").alias("a"))
        for k in (F.col("words") - 1, 1 - F.col("words"))
    ]
    return inner[0].union(inner[1])


def find_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language, as lang, rank, phrase, a (its count), l and r (counts of
    the parts at its weakest cut), n (words of the language) and score, floor(1000 a n / (l r)).

    ``docs`` has lang (null: ``und``) and text. Phrases have 2 to ``max_words`` words, don't cross
    punctuation or line ends and occur at least ``min_count`` times; those that occur only
    inside a longer one are left out. A-Z count as lower case. Null and empty texts have no
    words. Repeated rows count each time. Equal scores go by count, then by the phrase's bytes."""
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = word_counts(texts)
    frequent = hash_bitmap(counted.where(F.col("times") >= min_count).select("hash"))
    linked = hash_bitmap(frequent_pairs(texts, frequent, min_count))
    phrases = phrase_counts(longest_runs(texts, frequent, linked, max_words), min_count)
    totals = counted.groupBy("lang").agg(F.sum("times").alias("n"))
    own = weakest_cuts(phrases, totals).join(parts_of_longer(phrases), ["lang", "phrase", "a"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
