"""Repeated passages against a dictionary of all byte strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tillroll.llm.repeated_passages import remove_repeated_passages


def plain_removal(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        edges = [i for i in range(len(d) + 1) if (covered[i - 1] if i else 0) != (covered[i] if i < len(d) else 0)]
        out.append((bytes(b for b, c in zip(d, covered) if not c), list(zip(edges[::2], edges[1::2]))))
    return out


def random_texts() -> list[str | None]:
    draw = random.Random(8)
    fresh = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    shared = [fresh(n) for n in (39, 40, 41, 60, 300)]
    texts = [fresh(draw.randint(0, 80)) + draw.choice(shared) + fresh(draw.randint(0, 80)) for _ in range(80)]
    texts += ["a" * 39, "b" * 40, "c" * 41, "d" * 500, "ab" * 100, None, "", "x", fresh(4000) + shared[3]]
    texts += [texts[0], texts[1], texts[1][:90] + "!" + texts[1][90:]]
    return texts


@pytest.mark.parametrize("length, crowd", [(40, 5_000), (40, 3), (37, 0)])
def test_removed_bytes_match_all_strings(spark, length, crowd):
    texts = random_texts()
    rows = [(i if i % 7 else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    found = remove_repeated_passages(docs, length, crowd)
    assert found.columns == ["doc_id", "text", "start", "kept", "removed"]
    got = {r.start: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts, length)


def test_repeated_rows_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "q" * 10 + "rest of it")] * 2 + [(2, "something else entirely")], "doc_id long, text string")
    assert sorted(bytes(r.kept) for r in remove_repeated_passages(docs, 16).collect()) == [b"", b"", b"something else entirely"]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
