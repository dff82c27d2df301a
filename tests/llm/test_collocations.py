"""Phrases of words that belong together, against a count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillroll.llm.collocations import find_collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for phrase, c in own.items() if len(phrase) == 1)
        wanted = {p: c for p, c in own.items() if len(p) > 1 and c >= min_count}
        inner = {
            p[i : i + k] for p, c in wanted.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if c >= own[p[i : i + k]]
        }
        scored = []
        for p, a in wanted.items():
            if p not in inner:
                score, _, l, r = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def found(docs, **options) -> list[tuple]:
    result = find_collocations(docs, **options)
    assert result.columns == COLUMNS
    return sorted(tuple(r) for r in result.collect())


def test_phrases_match_a_count_of_all_phrases(spark):
    draw = random.Random(2)
    phrases = ["New York City", "in spite of the", "été à la", "round and round and round", "x"]
    rows = []
    for i in range(300):
        words = [draw.choice(phrases) if draw.random() < 0.4 else draw.choice("abcdefgh") for _ in range(40)]
        rows.append((draw.choice(["en", "fr", None]), "".join(w + draw.choice([" ", "  ", "\t", ", ", ".\n", "; "]) for w in words)))
    rows += [("en", None), ("fr", ""), ("de", None), (None, "..."), ("en", "new york city " * 2000)]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "lang string, text string, phrase string").repartition(5)
    for min_count, top in ((20, 50), (3, 2000)):
        expected = plain_collocations(rows, min_count, top)
        assert len(expected) > 30
        assert found(docs, min_count=min_count, top=top) == expected


def test_no_documents(spark):
    assert found(spark.createDataFrame([], "lang string, text string")) == []
