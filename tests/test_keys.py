"""Key checks on rows that break them."""

from __future__ import annotations

from tillroll.operators.validation import check_foreign_key, check_primary_key


def test_primary_key_reports_repeats_and_nulls(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "a"), (None, "c")]
    found = check_primary_key(spark.createDataFrame(rows, "id int, part string"), ["id", "part"]).collect()
    assert {tuple(r) for r in found} == {(2, "a", 2), (None, "c", 1)}


def test_foreign_key_reports_orphans_but_no_nulls(spark):
    facts = spark.createDataFrame([(1, 20170101), (2, 20170102), (3, None), (4, 20200101), (5, 20200101)], "SalesKey int, DateKey int")
    days = spark.createDataFrame([(20170101,), (20170102,)], "DateKey int")
    assert {r.SalesKey for r in check_foreign_key(facts, days, "DateKey").collect()} == {4, 5}
