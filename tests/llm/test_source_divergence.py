"""Vocabularies of sources, against plain counts and exact integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm.source_divergence import compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_comparison(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(own: Counter) -> dict[str, int]:
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 1) // (total + len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("levels", [(), (8,), (1, 2, 4)])
def test_sources_match_plain_counts(spark, levels):
    draw = random.Random(4)
    roots = ["inter", "Über", "été", "a", "zu", "日本", "INTERN"]
    rows = []
    for i in range(150):
        own = draw.choice(["s1", "s2", "s3", None])
        words = [draw.choice(roots) + draw.choice(["", "al", "est", "nation" + (own or "")]) * draw.randint(0, 2) for _ in range(30)]
        rows.append((draw.choice(["en", "de", None]), own, "".join(w + draw.choice([" ", "-", "7", "\n", "_"]) for w in words)))
    rows += [("en", "quiet", None), ("xx", "one", ""), ("xx", "two", "rare words only"), ("en", "s1", "long " * 50_000)] + rows[:3]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, term int").repartition(4)
    found = compare_sources(docs, top=12, levels=levels)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == plain_comparison(rows, 3, 12)


def test_no_documents(spark):
    assert compare_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
