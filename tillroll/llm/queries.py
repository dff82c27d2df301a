"""The operators of this package on the tables of a folder: ``documents`` (doc_id, text,
lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url) and
``benchmark`` (item_id, text). Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    collocations,
    compression_quality,
    decontamination,
    language_model,
    line_dedup,
    quality_rules,
    repeated_passages,
    simhash,
    source_divergence,
    token_files,
    toxicity,
    url_rules,
)
from tillroll.session import scratch_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as token ids and decoded again, with a digest of both."""
    tokens = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    ids = docs.select("doc_id", bpe.encode_text(spark, "text", tokens).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode_ids(spark, "ids", tokens).alias("decoded"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of every document as randomly addressable files and read each
    document's place, length and checksum back from them."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as definition:
        tokenizer = definition.read()
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer)
    stored = token_files.read_tokens(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it is in."""
    found = simhash.near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, distances from the usual text of the language and verdict of every document."""
    return quality_rules.judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))


def fold(parts: int) -> Column:
    """The fold of a document, from 0 to ``parts`` - 1, by a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def labels_of(spark: SparkSession, tables: str, label: str) -> DataFrame:
    """doc_id and one of the labels."""
    return spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col(label).alias("label"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is good, learnt outside the held-out fold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = compression_quality.train(docs, labels_of(spark, tables, "quality").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), model.score(spark, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is toxic, learnt outside the held-out fold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = toxicity.train(docs, labels_of(spark, tables, "toxic").where(fold(4) != 2))
    scored = docs.select("doc_id", (fold(4) == 2).alias("held_out"), model.score(spark, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return url_rules.judge_urls(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, each repeated line left only where it occurs first."""
    return line_dedup.remove_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the benchmark items that it holds, copied or edited."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    return decontamination.find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), items)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document, by a model of those outside the held-out fold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = language_model.train(docs.where(fold(10) != 0))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), *scored.columns[1:])


def language_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language, with the counts behind their scores."""
    return collocations.find_collocations(spark.read.parquet(f"{tables}/documents.parquet"))


def compared_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How each source differs from the others of its language, and in which terms."""
    return source_divergence.compare_sources(spark.read.parquet(f"{tables}/documents.parquet"))


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
