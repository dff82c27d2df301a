"""Quality rules: counts of words, symbols and repeats, and how far a text's make-up is from
the usual one in its language.

Two histograms are compared with the average document of the same language by their
Jensen-Shannon distance (0: alike, 1: nothing in common): the kinds of characters within
words, and how often the language's most common words occur among all words. Short texts
are not judged by a histogram that they can't fill. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

# The most frequent words of each language, in order of frequency.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par".split(),
    "es": "de la que el en y a los del se las por un para con no".split(),
}

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5  # words of a passage that counts as repeated


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def base_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long),
    besides ``words`` and ``text`` with nulls as empty texts."""
    n = F.size("words")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    window = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, WINDOW))))
    counted = (
        docs.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", words(F.col("text")))
        .withColumn("lines", lines)
        .withColumn("windows", F.slice(window, F.lit(1), F.greatest(n - WINDOW + 1, F.lit(0))))
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def again(x: Column, i: Column) -> Column:
        beside = (F.get("placed", i + k)["hash"] == x["hash"] for k in (-1, 1))
        return F.coalesce(next(beside), F.lit(False)) | F.coalesce(next(beside), F.lit(False))

    starts = F.sort_array(F.transform(F.filter("placed", again), lambda x: x["at"]))
    covered = F.transform("starts", lambda at, i: F.least(F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return (
        counted.withColumn("placed", F.when(repeats, placed))
        .withColumn("starts", starts)
        .withColumn("n_words", n.cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
        .drop("lines", "windows", "placed", "starts")
    )


def character_histogram() -> Column:
    """Capitals, other letters, digits, punctuation, symbols and the rest, of ``text``."""
    capitals = F.length(F.regexp_replace("text", r"\P{Lu}+", ""))
    rest = F.length("marks")
    digits = F.length(F.regexp_replace("marks", r"\P{Nd}+", ""))
    stops = F.length(F.regexp_replace("marks", r"[^.,;:!?'\"()\-]+", ""))
    counts = [capitals, F.col("word_chars") - rest - capitals, digits, stops, F.col("n_symbols")]
    return F.array(*(c.cast("double") for c in [*counts, rest - digits - stops - F.col("n_symbols")]))


def word_histogram(common: dict[str, list[str]]) -> Column:
    """How often each common word of the text's language occurs; null for a language
    without a list."""
    counted = F.lit(None).cast("array<int>")
    for language, listed in common.items():
        counts = F.array(*(F.size("words") - F.size(F.array_remove("words", word)) for word in listed))
        counted = F.when(F.col("lang") == language, counts).otherwise(counted)
    return counted


def shares(histogram: str) -> Column:
    """Counts as shares of their total in the column ``all_<histogram>``; null for none."""
    total = F.col(f"all_{histogram}")
    return F.when(total > 0, F.transform(histogram, lambda x: x / total))


def divergence(p: str, q: str) -> Column:
    """Jensen-Shannon distance of two arrays of shares; what is missing from a sum of 1 is a
    share of its own."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    def rest(shares_: str) -> Column:
        return F.greatest(1 - F.aggregate(shares_, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))

    whole = (F.concat(x, F.array(rest(x))) for x in (p, q))
    terms = F.zip_with(*whole, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)) / 2)


def judge_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_character_distance: float = 0.2,
    max_word_distance: float = 0.28,
    min_words_for_common: int = 50,
    common: dict[str, list[str]] = COMMON_WORDS,
) -> DataFrame:
    """One row per document: doc_id, the counts of ``base_counts``, ``base_failed`` (too few
    words, or too many in repeated passages), both distances and ``kept``.

    A null text counts as empty and fails. A null language is a language of its own; one
    without a list of common words is judged by its characters alone, as is a text of fewer
    than ``min_words_for_common`` words. Repeated rows are judged alike."""
    counted = base_counts(docs.select("doc_id", "lang", "text")).withColumn(
        "marks", F.regexp_replace("text", r"[\p{L}\x20\x09-\x0D]+", "")
    )
    histograms = counted.withColumn("characters", character_histogram()).withColumn("common", word_histogram(common))
    totals = histograms.withColumn("all_characters", F.col("word_chars")).withColumn("all_common", F.col("n_words"))
    measured = totals.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("lang"),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        shares("characters").alias("characters"),
        F.when(F.col("n_words") >= min_words_for_common, shares("common")).alias("common"),
    )
    measured = cut_lineage(measured)  # a few dozen numbers per document
    sizes = {"characters": 6, "common": max(map(len, common.values()))}
    usual = measured.groupBy("lang").agg(
        *(F.array(*(F.avg(F.get(c, F.lit(i))) for i in range(n))).alias(f"usual_{c}") for c, n in sizes.items())
    )
    compared = measured.join(usual, "lang").select(
        *(c for c in measured.columns if c not in sizes),
        divergence("characters", "usual_characters").alias("character_distance"),
        divergence("common", "usual_common").alias("word_distance"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    usual_enough = (F.coalesce("character_distance", F.lit(0.0)) <= max_character_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance
    )
    return compared.withColumn("base_failed", failed).withColumn("kept", ~failed & usual_enough).drop("lang")
