"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.simhash import bit_planes, close_pairs, links, near_duplicates


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(items: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for i in items:
            for j in items:
                if (items[i] ^ items[j]).bit_count() <= radius and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def near_numbers(count: int, seed: int) -> list[int]:
    """Fingerprints in clusters and chains, with repeats."""
    rng = random.Random(seed)
    out = [0, 2**64 - 1]
    while len(out) < count:
        x = rng.choice(out) if rng.random() < 0.7 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            x ^= 1 << bit
        out.append(x)
    return out


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_bit_planes_find_the_pairs_within_the_radius(radius):
    values = near_numbers(150, 5)
    planes = bit_planes(np.array(values, np.uint64))
    for step in (1, 2, 63, 64, 65, 149):
        expected = [(a ^ b).bit_count() <= radius for a, b in zip(values, values[step:])]
        assert close_pairs(planes, len(values), step, radius).tolist() == expected


@pytest.mark.parametrize("tile", [20_000, 7])
def test_links_join_what_all_pairs_join(spark, tile):
    items = {x - 2**64 if x >> 63 else x: x for x in near_numbers(300, 1)}
    items = {i: items[i] for i in sorted(items)}
    nodes = spark.createDataFrame([(i,) for i in items], "fingerprint long")
    found = {r.node: r.component for r in connected_components(links(nodes, 3, tile)).collect()}
    assert {i: found.get(i, i) for i in items} == plain_groups(items, 3)


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [
        None, "", " \n", "One two", "one TWO", "one two three", base, base.upper(), base + " end",
        base.replace("word7 ", "other "), "É " * 5, "é " * 5, "x" * 50_000, "a b c " * 3000,
    ]
    docs = spark.createDataFrame([(k + 10, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = near_duplicates(docs.repartition(3)).collect()
    marks = {k + 10: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == marks
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(marks, 3)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "only this one")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_id_link_others(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [" ".join(["new"] * k + [base]) for k in range(0, 40, 2)]
    marks = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    groups = plain_groups(marks, 3)
    assert any(marks[k] != marks[groups[k]] for k in marks)
    docs = spark.createDataFrame([(k if groups[k] == k else None, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates(docs).collect()
    expected = [(marks[k], groups[k]) for k in marks]
    assert sorted((r.fingerprint % 2**64, r.component_id) for r in found) == sorted(expected)


def test_components_of_chains_and_odd_links(spark):
    links_ = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (50, 55), (7, 7), (None, 3), (99, 99)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links_, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 55: 50, 60: 50}
