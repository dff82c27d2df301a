"""Benchmark leaks: copies, edited copies and clean documents."""

from __future__ import annotations

import random

from tillroll.llm.decontamination import GAP, MATCH, MISMATCH, align, find_leaks


def plain_alignment(a: list[str], b: list[str]) -> float:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            step = table[i - 1][j - 1] + (MATCH if x == y else MISMATCH)
            table[i][j] = max(0, step, table[i - 1][j] + GAP, table[i][j - 1] + GAP)
    return max(map(max, table)) / (MATCH * len(b))


def test_alignment_matches_the_plain_table():
    rng = random.Random(2)
    for _ in range(60):
        a, b = (rng.choices("abcd", k=rng.randint(1, 25)) for _ in range(2))
        assert align(a, b) == plain_alignment(a, b)


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(4)

    def prose(n: int) -> list[str]:
        return [f"w{rng.randint(0, 3000)}" for _ in range(n)]

    items = [prose(40) for _ in range(5)]
    edited = [w if i % 9 else "changed" for i, w in enumerate(items[1])]
    docs = {
        1: prose(300) + items[0] + prose(300),
        2: prose(50) + edited + prose(10),
        3: prose(500),
        4: items[2],
        5: items[0][:8] + prose(200),  # a quotation of a few words
        6: [w.upper() for w in items[3]] + items[4],
    }
    rows = [(k, " ".join(ws), "x") for k, ws in docs.items()] + [(7, None, "x"), (8, "", "x"), (4, " ".join(docs[4]), "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string")
    benchmark = [(i, " \n".join(ws)) for i, ws in enumerate(items)] + [(9, None), (10, ""), (11, "too short")]
    found = find_leaks(table, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 1), (4, 2), (6, 3), (6, 4)]


def test_many_edited_copies_beside_one_exact_copy_are_all_found(spark):
    item = [f"term{i}" for i in range(38)]
    edited = " ".join(w if i % 9 != 8 else "changed" for i, w in enumerate(item))
    texts = [" ".join(item)] + [f"document {i} {edited}" for i in range(6)] + [edited, edited]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(table, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert find_leaks(none, items).count() == 0
    assert find_leaks(items.toDF("doc_id", "text"), none.toDF("item_id", "text")).count() == 0


def test_copies_with_capitals_of_other_alphabets(spark):
    items = {1: "МОСКВА СТОЛИЦА РОССИИ И КРУПНЕЙШИЙ ГОРОД СТРАНЫ", 2: "Über Ästen Öffnen sich die Äpfel im Überfluss der Ähren"}
    docs = spark.createDataFrame([(k, f"before it {text} after it") for k, text in items.items()], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in found) == [(1, 1, 1.0), (2, 2, 1.0)]


def test_recall_by_edit_rate_against_all_alignments(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    items = [[word() for _ in range(rng.randint(25, 50))] for _ in range(40)]
    docs = []
    for rate in (0.0, 0.1, 0.2):
        for item in items:
            copy = [word() if rng.random() < rate else w for w in item]
            docs.append([word() for _ in range(20)] + copy + [word() for _ in range(20)])
    every = {(i, i % 40) for i, doc in enumerate(docs) if align(doc, items[i % 40]) >= 0.6}
    found = find_leaks(
        spark.createDataFrame([(i, " ".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"),
    )
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got <= every and len(every) > 100
    for first in (0, 40, 80):
        own = {pair for pair in every if first <= pair[0] < first + 40}
        assert len(got & own) >= 0.9 * len(own)
