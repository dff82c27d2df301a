"""Repeated lines: exact, edited, short and odd ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm.line_dedup import links_between, ranked_hash, remove_repeated_lines, word_codes

LONG = " ".join(f"term{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))


def test_one_occurrence_of_each_line_stays(spark):
    near = LONG.replace("termda ", "termdax ")
    texts = {
        1: "Read more on our site today, Anna\nfirst document's own line here",
        2: "own words of the second document\nread more on our site today anna!\nEnd.",
        3: LONG + "\nEnd.",
        4: "something new in the fourth one\n" + near,
        5: "read more on our site today anna",
        6: None,
        7: "",
        8: "End.\nEnd.",
    }
    docs = spark.createDataFrame([(k, v, "s") for k, v in texts.items()], "doc_id long, text string, place string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == {
        1: texts[1],
        2: "own words of the second document\nEnd.",
        3: texts[3],
        4: "something new in the fourth one",
        6: None,
        7: "",
        8: texts[8],
    }


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(None, "one line of several words here"), (1, "one line of several words here\nand more"), (2, "x"), (2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(docs).collect()) == [
        (0, "one line of several words here"), (1, "and more"), (2, "x"), (2, "x"),
    ]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_footers_and_scripts_without_spaces(spark):
    chinese = "我们的网站每天都会发布新的文章和图片"
    texts = [f"{chr(97 + i) * 12} own\nHome" for i in range(6)] + [chinese, chinese, chinese.replace("新", "好")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == {0: texts[0], **{i: texts[i].split("\n")[0] for i in range(1, 6)}, 6: chinese}


def test_other_texts_without_or_with_the_same_id_keep_their_lines(spark):
    rows = [(k, text) for k in (None, 7) for text in (f"the shared line of all\nunique {k} beginning", f"another {k} opening\nthe shared line of all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = "\n".join(r.text for r in remove_repeated_lines(docs).collect()).split("\n")
    own = ["another 7 opening", "another None opening", "the shared line of all", "unique 7 beginning", "unique None beginning"]
    assert sorted(left) == own


def test_many_edited_copies_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    lines = []
    for base in range(3):
        words = [f"w{chr(97 + base)}{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(90)]
        for _ in range(40):
            copy = list(words)
            for _ in range(draw.choice([0, 1, 2, 3, 4, 12, 30])):
                copy[draw.randrange(len(copy))] = "edit" + chr(97 + draw.randrange(26))
            lines.append(copy)
    draw.shuffle(lines)

    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j in range(i):
            if edits(a, lines[j]) <= len(a) // 5:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in remove_repeated_lines(docs).collect()} == set(group)
    assert 3 < len(set(group)) < len(lines) / 2


def test_edited_copies_of_short_and_middling_lines_are_found(spark):
    draw = random.Random(5)
    lines = []
    for n in list(range(5, 51)) * 2:
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(n)]
        copy = list(words)
        for _ in range(draw.randint(1, n // 5 + 1)):  # some are one edit too far
            at = draw.randrange(len(copy))
            copy[at : at + 1] = draw.choice([[], ["new"], [copy[at], "more"]])
        lines += [words, copy]
    first = [
        i for i, a in enumerate(lines)
        if i % 2 == 0 or edits(a, lines[i - 1]) > max(len(a), len(lines[i - 1])) // 5
    ]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert sorted(r.doc_id for r in remove_repeated_lines(docs).collect()) == first
    assert len(first) < 0.75 * len(lines)


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_different_lines_with_a_common_phrase_leave_no_pairs(spark):
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(4000)]
    lines = [draw.sample(words, 30) for _ in range(300)]
    edited = [*lines[7][:12], "changed", *lines[7][13:]]
    rows = [(i, len(line), " ".join(line)) for i, line in enumerate([*lines, edited])]
    coded = spark.createDataFrame(rows, "node long, words int, line string")
    coded = coded.select("node", "words", word_codes(F.transform(F.split("line", " "), ranked_hash)).alias("codes"))
    # All lines meet in one set, none joined with another yet.
    labelled = coded.select(F.lit(1).cast("long").alias("key"), "node", F.col("node").alias("component"))
    assert [tuple(r) for r in links_between(labelled, coded, 0.8).collect()] in ([(7, 300)], [(300, 7)])
