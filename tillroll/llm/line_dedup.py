"""Removal of lines that occur elsewhere, exactly or with small edits.

Lines are normalised (lower case, digits as 0, letters and digits only) and grouped by a
hash. Different lines are linked if their edit distance in words is small. Of each group of
linked lines the first occurrence stays. All of it is column expressions and joins.

Lines meet if they share two of their ``RARE`` rarest words, taking long words for rare. By the
pigeonhole principle, lines up to RARE - 2 edits apart always do. Lines long enough for more edits
also meet if they share a run of ``RUN`` words among the ``RUNS`` of theirs with the smallest hashes or
two of the three rarest words, which nearly all within the limit do. Texts don't travel: a line is compared by a string that has
one character for each word.

Many edited copies of one line meet in the same sets. Each set is first compared with two of
its lines, which joins most of such copies; after that only lines that are not yet joined are
compared with each other. They are compared where they meet, so that only lines that are similar
leave the join; a set of very many lines is dealt out to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.arrays import text_bytes
from tillroll.llm.components import connected_components
from tillroll.session import cut_lineage, ship_library, stored

RARE = 5
RUN, RUNS = 4, 8
# Lines of one set that a task compares with the whole set.
TILE = 2_000
PARITY = ["parity0", "parity1", "parity2", "parity3"]

# Letters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese):
# each counts as a word. Plain ranges are many times faster than the names of the scripts.
UNSPACED = "([\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u4DBF\\u4E00-\\u9FFF\\uF900-\\uFAFF])"


def normalised(text: Column) -> Column:
    """``text`` in lower case with digits as 0 and a space for all else but letters and line breaks."""
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $1 ")
    return F.regexp_replace(F.translate(spaced, "123456789", "000000000"), r"[^\p{L}0\n]+", " ")


def numbered_lines(docs: DataFrame, min_letters: int, min_docs: int) -> DataFrame:
    """``row`` (doc_id and hash of the text), ``place`` in it, hash (``node``), word count, word codes and
    ``keys`` of every line that has at least ``min_letters`` letters and digits or is in at least
    ``min_docs`` documents."""
    row = F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("row")
    lines = docs.select(row, F.posexplode(F.split(normalised(F.col("text")), "\n")).alias("place", "line"))
    lines = lines.select("row", "place", F.btrim("line").alias("line")).where("line <> ''")
    words = F.transform(F.split("line", " "), ranked_hash)
    # Inside the function the hashes are a value, computed once.
    made = F.transform(F.array(words), lambda h: F.struct(F.size(h).alias("words"), word_codes(h).alias("codes"), line_keys(h).alias("keys")))
    lines = lines.select("row", "place", F.xxhash64("line").alias("node"), F.length("line").alias("length"), F.inline(made))
    lines = stored(lines.withColumn("short", F.col("length") - F.col("words") + 1 < min_letters).drop("length"), "lines")
    held = lines.where("short").groupBy("node").agg(F.count_distinct("row").alias("docs"))
    common = stored(held.where(F.col("docs") >= min_docs).select("node"), "common-lines")
    return lines.where("NOT short").union(lines.where("short").join(common, "node", "left_semi").select(lines.columns))


def ranked_hash(word: Column) -> Column:
    """57 bits of a word's hash below its length, long words first in order."""
    length = F.least(F.length(word), F.lit(63))
    return F.shiftleft((63 - length).cast("long"), 57).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 7))


def line_keys(hashes: Column) -> Column:
    """A key for every two of the rarest words of a line and, if it is long, for some of its runs."""
    rare = F.slice(F.array_sort(F.array_distinct(hashes)), 1, RARE)
    pairs = F.flatten(F.transform(rare, lambda a, i: F.transform(F.slice(rare, 1, i), lambda b: F.xxhash64(a, b))))
    starts = F.sequence(F.lit(0), F.size(hashes) - RUN)
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(RUN))))
    few = F.slice(F.array_sort(F.array_distinct(runs)), 1, RUNS)
    return F.when(F.size(hashes) < 5 * (RARE - 1), pairs).otherwise(F.concat(F.slice(pairs, 1, 3), few))


def word_codes(hashes: Column) -> Column:
    """A string with one character for each word, from 8 bits of the word's hash, so that an edit
    distance of characters counts words."""
    return F.array_join(F.transform(hashes, lambda h: F.char(h.bitwiseAND(F.lit(0xFF)))), "")


def allowed_edits(words: Column, similarity: float) -> Column:
    return F.floor((1 - similarity) * words + 1e-9).cast("int")


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that join different lines within an edit distance of 1 - ``similarity`` of
    the longer one's words, directly or through others."""
    if not 0.75 <= similarity <= 1:  # below, short lines within the limit may share no two words
        raise ValueError("similarity must be from 0.75 to 1")
    long_enough = lines.where(allowed_edits(F.col("words") + 1, similarity) > 0)
    own = Window.partitionBy("key")
    keyed = long_enough.select("node", F.explode("keys").alias("key"))
    ends = keyed.withColumn("first", F.min("node").over(own)).withColumn("last", F.max("node").over(own))
    members = stored(ends.where("first < last").distinct(), "meeting-lines")
    met = stored(members.select("node").distinct(), "met-lines")
    coded = stored(long_enough.select("node", "words", "codes").join(met, "node", "left_semi").dropDuplicates(["node"]), "compared-lines")

    near = members.select("node", F.explode(F.array("first", "last")).alias("end")).where("node <> end")
    joined = confirmed(near, coded, similarity)
    known = coded.select("node").join(connected_components(joined), "node", "left")
    known = stored(known.withColumn("component", F.coalesce("component", "node")), "joined-lines")
    return joined.union(links_between(members.select("key", "node").join(known, "node"), coded, similarity))


def links_between(labelled: DataFrame, coded: DataFrame, similarity: float) -> DataFrame:
    """Pairs of components (``a``, ``b``) with similar lines in one set; ``labelled`` has the ``component``
    of every ``node`` in the set of each ``key``."""
    labelled = cut_lineage(labelled)
    sizes = labelled.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.count("*").alias("groups"),
        F.ceil(F.sum("count") / TILE).alias("tiles"),
    )
    open_sets = labelled.join(largest.where("groups > 1").drop("groups"), "key").join(with_parity(coded), "node")
    a = open_sets.where("component <> largest").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles")).alias("a")
    b = open_sets.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).alias("b")
    same_set = (F.col("a.key") == F.col("b.key")) & (F.col("a.tile") == F.col("b.tile"))
    apart = F.col("a.component") != F.col("b.component")
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.node") < F.col("b.node"))
    allowed = allowed_edits(F.greatest("a.words", "b.words"), similarity)
    fits = F.abs(F.col("a.words") - F.col("b.words")) <= allowed
    # An edit changes the parity of two codes at most. This is far cheaper than the edit distance.
    unlike = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY), F.lit(0))
    may_fit = unlike <= 2 * allowed
    near = F.call_function("levenshtein", F.col("a.codes"), F.col("b.codes"), allowed) >= 0
    found = a.join(b, same_set & apart & once & fits & may_fit & near)
    return cut_lineage(found.select(F.col("a.component").alias("a"), F.col("b.component").alias("b")).distinct())


def with_parity(coded: DataFrame) -> DataFrame:
    """``coded`` with 256 bits in the columns ``PARITY``: whether each word code occurs an odd number of times."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                data, offsets = text_bytes(part["codes"])
                # Codes from 128 take two bytes in UTF-8, of which the first is 0xC2 or 0xC3.
                first = data >= 0xC2
                high = np.append(False, data[:-1] == 0xC3)
                row = np.repeat(np.arange(len(part)), np.diff(offsets))
                place = (row * 256 + data + 64 * high)[~first]
                odd = np.bincount(place, minlength=256 * len(part)).astype(np.uint8) & 1
                planes = np.packbits(odd).view(np.int64).reshape(-1, len(PARITY))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(p) for p in planes.T)], [*part.schema.names, *PARITY])

    ship_library(coded.sparkSession)
    schema = T.StructType([*coded.schema, *(T.StructField(p, T.LongType()) for p in PARITY)])
    return coded.mapInArrow(add, schema)


def confirmed(pairs: DataFrame, coded: DataFrame, similarity: float) -> DataFrame:
    """The pairs of nodes whose lines differ in few enough words, as ``a`` and ``b``."""
    a, b = pairs.columns
    pairs = pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    both = pairs.join(coded.toDF("a", "words_a", "codes_a"), "a").join(coded.toDF("b", "words_b", "codes_b"), "b")
    allowed = allowed_edits(F.greatest("words_a", "words_b"), similarity)
    fitting = both.withColumn("allowed", allowed).where("abs(words_a - words_b) <= allowed")
    return cut_lineage(fitting.where("levenshtein(codes_a, codes_b, allowed) >= 0").select("a", "b"))


def remove_repeated_lines(docs: DataFrame, min_letters: int = 10, min_docs: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with each repeated line left only where it occurs first, by doc_id and place.

    Lines of fewer than ``min_letters`` letters and digits stay if fewer than ``min_docs``
    documents hold them: they repeat by chance. Lines without any always stay. Documents left
    without any line go; those that had none before (empty or null) stay as they are. Rows
    with the same doc_id and text count as one document and keep the same lines. Nulls
    come first. All columns are kept, whatever their names."""
    lines = numbered_lines(docs.select("doc_id", "text"), min_letters, min_docs)
    groups = connected_components(similar_lines(lines, similarity))
    placed = lines.select("row", "place", "node").join(groups, "node", "left")
    placed = placed.select("row", "place", F.coalesce("component", "node").alias("component"))
    kept = placed.groupBy("component").agg(F.min(F.struct("row", "place")).alias("kept"), F.count("*").alias("times"))
    removed = (
        placed.join(cut_lineage(kept.where("times > 1").drop("times")), "component")
        .where(~F.struct("row", "place").eqNullSafe(F.col("kept")))
        .groupBy(F.col("row").alias("removed_from"))
        .agg(F.collect_set("place").alias("removed_places"))
    )
    own = docs.alias("own")
    same_id = F.col("own.doc_id").eqNullSafe(F.col("removed.removed_from.doc_id"))
    same_row = same_id & (F.xxhash64("own.text") == F.col("removed.removed_from.hash"))
    joined = own.join(stored(removed, "removed-lines").alias("removed"), same_row, "left")
    places = F.col("removed.removed_places")
    left = F.filter(F.split("own.text", "\n"), lambda line, i: ~F.array_contains(places, i))
    text = F.when(places.isNull(), F.col("own.text")).otherwise(F.array_join(left, "\n")).alias("text")
    kept_rows = joined.where(places.isNull() | (F.btrim(F.array_join(left, ""), F.lit(" \t\r")) != ""))
    return kept_rows.select(*(text if c == "text" else F.col(f"own.`{c}`") for c in docs.columns))
