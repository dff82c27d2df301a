"""Counts and verdicts of the quality rules against plain Python."""

from __future__ import annotations

import random
import re

from tillroll.llm.quality_rules import judge_quality


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b c d e a b c d e a b c d e", "é ## x\n\né ## x\n 日本 <b>", "x " * 40]
    texts += [" ".join(rng.choices(["a", "b", "c\n", "d#", "É"], k=rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, "en", t, 0) for i, t in enumerate(texts)], "doc_id long, lang string, text string, words int")
    for row in judge_quality(docs).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == plain_counts(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_unusual_texts_are_dropped_and_usual_ones_kept(spark):
    rng = random.Random(2)
    common = "the of and to in a is that for it".split()

    def prose(seed: int) -> str:
        return " ".join(rng.choice(common) if rng.random() < 0.5 else f"w{'abcdefgh'[seed % 8]}{''.join(rng.choices('aeioulmn', k=5))}" for _ in range(120))

    usual = [prose(i) for i in range(40)]
    odd = [" ".join(w + "***" for w in prose(0).split()), prose(1).upper().replace(" ", "!! ")]
    rows = [(i, None if i == 3 else "en", t) for i, t in enumerate(usual + odd)]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string")).where("kept").collect()}
    assert kept == set(range(40))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
