"""The stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(words))


def documents(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, t, "en", "own", len(t or "")) for i, t in texts], COLUMNS)


def ids_and_texts(docs) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_of_each_group_stays_and_no_unrelated_text_goes(spark, tables_dir):
    copied, other, long = prose(1), prose(2), prose(3, 60_000)
    rows = [(1, copied), (2, copied), (2, other), (None, prose(4)), (None, prose(5)), (7, long), (7, long), (8, None), (9, "")]
    left = ids_and_texts(corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, rows), tables_dir))
    assert [t for _, t in left].count(copied) == 1
    assert (2, other) in left and (None, prose(4)) in left and (None, prose(5)) in left
    assert left.count((7, long)) == 1 and len(left) == 6  # the two empty ones are copies, too


def test_leaks_go_without_other_texts_of_their_id(spark, tables_dir):
    item = spark.read.parquet(f"{tables_dir}/benchmark.parquet").where("size(split(text, ' ')) > 20").first().text
    rows = [(1, prose(1) + " " + item), (1, prose(2)), (None, item), (None, prose(3)), (4, None)]
    left = ids_and_texts(corpus_pipeline.remove_benchmark_leaks(spark, documents(spark, rows), tables_dir))
    assert left == sorted([(1, prose(2)), (None, prose(3)), (4, None)], key=str)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, tables_dir, name, stage):
    result = stage(spark, documents(spark, []), tables_dir)
    assert result.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and result.count() == 0


def test_report_counts_what_each_stage_left(spark):
    schema = "text string, lang string, source string"
    first = [("a b\tc", "en", "web"), (None, "en", "web"), ("d", None, "web"), (" ", None, "web"), ("e f", "de", "news")]
    results = [("documents", first), ("some", first[:1] + first[2:4]), ("none", [])]
    found = corpus_pipeline.count_by_stage([(name, spark.createDataFrame(rows, schema)) for name, rows in results]).collect()
    assert len(found) == 9 and {tuple(r) for r in found} == {
        (0, "documents", None, "web", 2, 1, None),
        (0, "documents", "de", "news", 1, 2, None),
        (0, "documents", "en", "web", 2, 3, None),
        (1, "some", None, "web", 2, 1, 1.0),
        (1, "some", "de", "news", 0, 0, 0.0),
        (1, "some", "en", "web", 1, 3, 0.5),
        (2, "none", None, "web", 0, 0, 0.0),
        (2, "none", "de", "news", 0, 0, None),
        (2, "none", "en", "web", 0, 0, 0.0),
    }
