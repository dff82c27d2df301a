"""From raw documents to token ids of a training corpus, in five stages.

Each stage takes all documents that the one before kept and returns those that it keeps, with
the columns of ``documents``; the last one adds their token ids. ``run`` stores every
stage's result in the session's shared folder (``spark.checkpoint.dir``), ``report`` also counts
what each of them kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import bpe, compression_quality, decontamination, line_dedup, queries, simhash
from tillroll.session import scratch_path

MIN_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier finds unlikely to be good."""
    model = compression_quality.train(spark.read.parquet(f"{sf_dir}/documents.parquet"), queries.labels_of(spark, sf_dir, "quality"))
    return docs.where(model.score(spark, "text") >= MIN_QUALITY)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each repeated line where it occurs first."""
    return line_dedup.remove_repeated_lines(docs)


def as_rows(docs: DataFrame) -> DataFrame:
    """``text`` with a number of its row in place of the doc_id, so that other texts under the same
    or no doc_id are documents of their own."""
    return docs.select(row_number().alias("doc_id"), "text")


def row_number() -> Column:
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` but for those whose row number is in ``rows``."""
    numbered = docs.withColumn("_row", row_number())
    return numbered.join(rows.toDF("_row"), "_row", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of equal rows."""
    groups = simhash.near_duplicates(as_rows(docs), shingle_words=3, radius=3)
    return without(docs, groups.where("doc_id <> component_id").select("doc_id")).dropDuplicates()


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(as_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, leaks.select("doc_id").distinct())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, little-endian unsigned 32-bit integers, and ``n_tokens``."""
    tokens = bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = docs.withColumn("token_ids", bpe.encode_text(spark, "text", tokens))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def stored_stages(spark: SparkSession, sf_dir: str) -> list[tuple[str, DataFrame]]:
    """The documents of a folder of tables and what each stage left of them, as stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    results = [("documents", docs)]
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        results.append((name, docs))
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder of tables."""
    return stored_stages(spark, sf_dir)[-1][1]


def count_by_stage(results: list[tuple[str, DataFrame]]) -> DataFrame:
    """``docs`` and ``words`` of every language and source in each result, and ``docs_left``, the
    share of the result before. A group that a stage drops altogether stays with zeros."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0))
    counts = [
        docs.groupBy("lang", "source").agg(F.count("*").alias("docs"), F.sum(words).alias("words")).withColumn("step", F.lit(step))
        for step, (_, docs) in enumerate(results)
    ]
    steps = F.explode(F.sequence(F.lit(0), F.lit(len(results) - 1)))
    zeros = results[0][1].select("lang", "source").distinct().select("lang", "source", F.lit(0).alias("docs"), F.lit(0).alias("words"), steps.alias("step"))
    total = reduce(DataFrame.union, counts, zeros).groupBy("lang", "source", "step").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    before = F.lag("docs").over(Window.partitionBy("lang", "source").orderBy("step"))
    names = F.array(*(F.lit(name) for name, _ in results))
    left = F.when(before > 0, F.col("docs") / before)
    return total.select("step", F.get(names, F.col("step")).alias("stage"), "lang", "source", "docs", "words", left.alias("docs_left"))


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every stage keeps of each language and source, so that one that drops too much is seen."""
    return count_by_stage(stored_stages(spark, sf_dir))
