"""Held-out accuracy of the classifiers and exact parts of the language model."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tillroll.llm import compression_quality, language_model, toxicity
from tillroll.llm.samples import draw_texts


def prose(rng: random.Random, n: int = 80) -> str:
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(n))


def train(package, labelled):
    return package.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "label"))


def test_samples_depend_on_ids_alone_and_have_about_the_size_asked_for(spark):
    rows = [(i, f"text {i}", int(i % 4 == 0)) for i in range(4000)] + [(None, "x", 1), (5000, None, 1), (5001, "y", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    drawn = [draw_texts(docs.drop("label"), docs.select("doc_id", "label"), 300) for docs in (labelled, labelled.repartition(7))]
    samples = [sorted(tuple(r) for r in sample.select("doc_id", "text", "label").collect()) for sample, _ in drawn]
    assert samples[0] == samples[1] and drawn[0][1] == {0: 3000, 1: 1001}
    assert all(240 < sum(r[2] == label for r in samples[0]) < 360 for label in (0, 1))
    assert all(r in set(rows) for r in samples[0])


def test_quality_scores_tell_new_texts_apart(spark):
    rng = random.Random(1)
    good = [prose(rng) for _ in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in prose(rng).split()) for _ in range(120)]
    rows = [(i, t, int(i % 2 == 0)) for i, t in enumerate(x for pair in zip(good, bad) for x in pair)]
    model = train(compression_quality, spark.createDataFrame(rows[:160] + [(999, None, 1)], "doc_id long, text string, label int"))
    asked = spark.createDataFrame(rows[160:] + [(500, None, 1), (501, "", 1)], "doc_id long, text string, label int")
    scored = asked.select("doc_id", "label", model.score(spark, "text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == bool(r.label) for r in scored if r.doc_id < 500)


def test_toxicity_scores_tell_new_texts_apart(spark):
    # Insults and the made-up word "zorgelix" are strewn into invented prose for this test.
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = prose(rng).split()
        if i % 5 == 0:
            for _ in range(5):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "scum", "stupid", "zorgelix"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    model = train(toxicity, spark.createDataFrame(rows[:200], "doc_id long, text string, label int"))
    assert any(s.startswith("zorge") for s in model.signs)
    asked = spark.createDataFrame(rows[200:] + [(900, None, 0), (901, "", 0)], "doc_id long, text string, label int")
    scored = asked.select("label", model.score(spark, "text").alias("score")).collect()
    assert all((r.score >= 0.3) == bool(r.label) for r in scored)


def test_models_without_labels_give_a_constant(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    texts = spark.createDataFrame([("some text",), (None,)], "text string")
    for package in (compression_quality, toxicity):
        scores = {r[0] for r in texts.select(train(package, none).score(spark, "text")).collect()}
        assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_base_scores_are_exact_and_the_model_prefers_known_pairs(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 3)
    train = ["The cat sat on the mat", "the cat ate", None, "", "É é\nthe end"] * 4
    asked = ["the CAT sat", "cat the sat", None, "", "unseen words here the", "é " * 30]
    model = language_model.train(spark.createDataFrame([(t,) for t in train], "text string"))
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    rows = sorted(language_model.score_texts(docs, model).collect(), key=lambda r: r.doc_id)

    def tokens(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]

    counts = Counter(t for text in train for t in tokens(text))
    total = sum(counts.values())
    for row, text in zip(rows, asked):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert abs(row.base_score - base) < 1e-6
    assert rows[0].score > rows[1].score


def test_a_model_of_many_volumes_leaves_no_count_out(spark, monkeypatch):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, prose(rng)) for i in range(20)] * 2, "doc_id long, text string")
    scores = []
    for room in (1 << 27, 2500):
        monkeypatch.setattr(language_model, "VOLUME_ENTRIES", room)
        model = language_model.train(docs)
        scores.append(sorted((r.doc_id, r.score) for r in language_model.score_texts(docs, model).collect()))
    assert model.volumes > 1
    assert all(a[0] == b[0] and abs(a[1] - b[1]) < 1e-6 for a, b in zip(*scores, strict=True))


def test_a_pair_seen_once_counts(spark):
    model = language_model.train(spark.createDataFrame([("red fox",), ("blue owl",)], "text string"))
    docs = spark.createDataFrame([(1, "red fox"), (2, "red owl")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, model).collect()}
    assert scores[1] > scores[2] + 1e-6


def test_language_model_on_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.train(none)
    assert language_model.score_texts(none, model).count() == 0
    assert language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first().n_known == 0
