"""How the vocabulary of each source differs from that of the others in its language.

Only terms that enough documents of a language hold are compared. They are found level by level,
as an iceberg query: first the documents that hold a term with a given beginning are counted,
and a beginning that too few hold is dropped, with all terms that start with it. The next
level extends only what is left by further bytes, until complete terms remain.

Each source then gives each kept term a share of its text, smoothed so that none is zero, and the
divergence of two sources adds up the squared differences of the shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import hashed, in_bitmap, mixed, runs, slices
from tillroll.llm.bitmaps import hash_bitmap
from tillroll.session import scratch_path, ship_library

SLICE = 8_000_000  # bytes of text whose counts are added up before they leave a task
CODES = np.arange(256)
LETTERS = (CODES >= 128) | ((CODES | 32) >= 97) & ((CODES | 32) <= 122)
BILLION = 1_000_000_000
Sieve = tuple[int | None, Broadcast]  # bytes of a beginning (None: the whole term), and which are left


def beginnings(terms: pa.Array, size: int | None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different first ``size`` bytes of terms (None: all), a hash of each, and which of them
    each term has."""
    return hashed(terms if size is None else pc.binary_slice(terms.cast(pa.large_binary()), 0, size))


def surviving_terms(terms: pa.Array, langs: np.ndarray, sieves: list[Sieve]) -> np.ndarray:
    """For each term (row) and language (column) whether all its beginnings so far were kept."""
    alive = np.ones((len(terms), len(langs)), bool)
    for size, kept in sieves:
        _, hashes, picks = beginnings(terms, size)
        for k, lang in enumerate(langs):
            alive[:, k] &= in_bitmap(kept.value, mixed(hashes, lang))[picks]
    return alive


def terms_of(batch: pa.RecordBatch, sieves: list[Sieve]) -> Iterator[tuple]:
    """For each slice of ``batch`` (lang, source, text) its different terms, hashes of the batch's
    languages, and the text and the term of every occurrence that is still in the running."""
    langs = batch.column("lang").dictionary_encode()
    lang_of = langs.indices.to_numpy(zero_copy_only=False)
    lang_hashes = hashed(langs.dictionary)[1]
    done = 0
    for data, offsets in slices(batch.column("text"), SLICE):
        found, starts = runs(data, offsets, LETTERS[data])
        coded = found.dictionary_encode()
        picks = coded.indices.to_numpy(zero_copy_only=False)
        text = np.searchsorted(offsets, starts, "right") - 1 + done
        own = np.unique(lang_of[done : done + len(offsets) - 1])
        column = np.searchsorted(own, lang_of[text])
        kept = surviving_terms(coded.dictionary, lang_hashes[own], sieves)[picks, column]
        yield coded.dictionary, lang_hashes[lang_of], text[kept], picks[kept]
        done += len(offsets) - 1


def kept_beginnings(docs: DataFrame, sieves: list[Sieve], size: int | None, min_docs: int) -> DataFrame:
    """Hashes of language and first ``size`` bytes of terms that at least ``min_docs`` documents hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, langs, text, picks in terms_of(batch, sieves):
                _, hashes, heads = beginnings(terms, size)
                held = np.unique(text * len(hashes) + heads[picks])  # each beginning once for a document
                text, head = np.divmod(held, max(1, len(hashes)))
                found, docs_with = np.unique(mixed(hashes[head], langs[text]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(docs_with)], ["hash", "docs"])

    counted = docs.mapInArrow(count, "hash long, docs long").groupBy("hash").agg(F.sum("docs").alias("docs"))
    return counted.where(F.col("docs") >= min_docs).select("hash")


def term_counts(docs: DataFrame, sieves: list[Sieve]) -> DataFrame:
    """``lang``, ``source``, ``term``, ``times`` and ``docs`` (how many hold it) of every term left."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            _, first, group = np.unique(group_codes(batch), return_index=True, return_inverse=True)
            for terms, _, text, picks in terms_of(batch, sieves):
                held, times = np.unique(text * len(terms) + picks, return_counts=True)
                text, term = np.divmod(held, max(1, len(terms)))
                code = group[text] * len(terms) + term
                found, place = np.unique(code, return_inverse=True)
                own, term = np.divmod(found, max(1, len(terms)))
                labels = groups.take(pa.array(first[own]))
                columns = [
                    labels.field("lang"),
                    labels.field("source"),
                    terms.take(pa.array(term)).cast(pa.string()),
                    pa.array(np.bincount(place, times, len(found)).astype(np.int64)),
                    pa.array(np.bincount(place, minlength=len(found))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "times", "docs"])

    # Rows are added up for each slice before they leave a task. Dealt by term, both groupings of
    # them need no other shuffle.
    counted = docs.mapInArrow(count, "lang string, source string, term string, times long, docs long").repartition("lang", "term")
    return counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))


def group_codes(batch: pa.RecordBatch) -> np.ndarray:
    """A number for every row, equal where language and source are."""
    lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    return lang.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(source.dictionary) + source.indices.to_numpy(zero_copy_only=False)


def stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def kept_terms(docs: DataFrame, min_docs: int, levels: tuple[int, ...]) -> DataFrame:
    """``lang`` and ``term`` of terms that at least ``min_docs`` documents of the language hold, with
    ``used``, how often each source has it, and ``lang_times``, the sum."""
    sieves: list[Sieve] = []
    for size in (*levels, None):
        sieves.append((size, hash_bitmap(kept_beginnings(docs, sieves, size, min_docs))))
    by_term = term_counts(docs, sieves).groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "times")).alias("used"), F.sum("times").alias("lang_times"), F.sum("docs").alias("docs")
    )
    return stored(by_term.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")


def share(times: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 (times + 1) / (total + terms)), exact beyond 64 bits."""
    wide = (times + 1).cast("decimal(19,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, (total + terms).cast("decimal(19,0)"))


def pair_sums(shares: DataFrame) -> DataFrame:
    """The summed differences of every two sources of a language. ``shares`` has ``lang`` and for
    each kept term an array ``p`` with its share in every source."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            of = langs.indices.to_numpy(zero_copy_only=False)
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column("p").filter(pa.array(of == k))
                p = own.flatten().to_numpy().reshape(len(own), -1)
                count = p.shape[1]
                sums = np.concatenate([((p[:, [i]] - p) ** 2 // p).sum(axis=0) for i in range(count)])
                a, b = np.divmod(np.arange(count * count), count)
                columns = [pa.array([lang] * len(sums), pa.string()), pa.array(a), pa.array(b), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])

    summed = shares.mapInArrow(add_up, "lang string, a long, b long, value long")
    return summed.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, min_docs: int = 3, top: int = 200, levels: tuple[int, ...] = (8,)) -> DataFrame:
    """The divergence of every source (``docs`` has lang, source and text) from each other source
    of its language, and the terms that stand out in it.

    Rows have lang, source, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has the other
    sources, part ``term`` the ``top`` terms that the source uses more than its language. Terms are
    runs of letters, in which all that is not ASCII counts as a letter; A-Z are lower-cased. A term
    counts if at least ``min_docs`` documents of the language hold it. ``levels`` are the bytes of
    the beginnings that are counted before complete terms. Nulls are empty strings; a source without
    terms still has all its pairs. Repeated rows count each time."""
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = kept_terms(texts, min_docs, levels)
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    totals = kept.select("lang", F.inline("used")).groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])

    # The result has a row for every two sources, so a language's sources fit in a row.
    total, terms = F.col("total"), F.col("terms")
    unused = F.when(terms > 0, share(F.lit(0), total, terms)).otherwise(1)
    rows = groups.groupBy("lang", "terms", "lang_total").agg(F.sort_array(F.collect_list(F.struct("source", "total", unused.alias("p")))).alias("sources"))
    rows = stored(rows, "sources")
    times = F.map_from_entries("used")
    both = kept.withColumn("times", times).join(rows, "lang")
    shares = F.transform("sources", lambda s: F.when(F.col("times")[s.source].isNull(), s.p).otherwise(share(F.col("times")[s.source], s.total, terms)))
    both = both.select("lang", "term", "sources", "times", shares.alias("p"), share(F.col("lang_times"), F.col("lang_total"), terms).alias("q"))
    summed = pair_sums(both.select("lang", "p"))
    numbered = rows.select("lang", F.posexplode("sources.source").alias("number", "source"))
    a, b = numbered.toDF("lang", "a", "source"), numbered.toDF("lang", "b", "item")
    pairs = a.join(b, "lang").where("a <> b").join(summed, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = both.select("lang", "term", "q", "times", F.inline(F.arrays_zip("sources.source", "p"))).where("times[source] IS NOT NULL AND p > q")
    telling = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, telling)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))
