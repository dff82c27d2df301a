"""The stored-fact lookup of the incremental load against a brute-force match.

Rows are made up for the test, with null dates, null customers and dates
outside the batch's range.
"""

from __future__ import annotations

from decimal import Decimal

from tillroll.operators.loading import MATCH_KEY, facts_sharing_keys

KEY_SCHEMA = "OrderID string, DateKey int, Sales decimal(10,2), CustomerID string"


def _brute(stored, batch):
    def same(a, b):
        return all(x == y for x, y in zip(a, b))

    return sorted((s for s in stored if any(same(s[:4], b) for b in batch)), key=repr)


def test_lookup_matches_brute_force(spark):
    d = Decimal
    stored = [
        ("O1", 20160101, d("1.00"), "C1", 1),
        ("O1", 20160101, d("1.00"), "C1", 2),  # the same key stored twice
        ("O1", 20160101, d("2.00"), "C1", 3),
        ("O2", None, d("3.00"), "C2", 4),
        ("O3", 20161231, d("4.00"), None, 5),
        ("O4", 20150101, d("5.00"), "C4", 6),  # outside the batch's dates
        (None, 20160601, d("6.00"), "C5", 7),
    ]
    batch = [
        ("O1", 20160101, d("1.00"), "C1"),
        ("O2", None, d("3.00"), "C2"),
        ("O3", 20161231, d("4.00"), None),
        ("O4", 20160101, d("5.00"), "C4"),
        (None, 20160601, d("6.00"), "C5"),
        ("O9", 20160301, d("9.00"), "C9"),
    ]
    facts = spark.createDataFrame(stored, KEY_SCHEMA + ", SalesKey long")
    lines = spark.createDataFrame(batch, KEY_SCHEMA)
    got = sorted((tuple(r) for r in facts_sharing_keys(facts, lines).select(*MATCH_KEY, "SalesKey").collect()), key=repr)
    assert got == _brute(stored, batch)
    assert sorted(r[4] for r in got) == [1, 2, 4, 5, 7]


def test_lookup_without_null_dates_skips_null_date_facts(spark):
    d = Decimal
    stored = [("O2", None, d("3.00"), "C2", 1), ("O1", 20160101, d("1.00"), "C1", 2)]
    facts = spark.createDataFrame(stored, KEY_SCHEMA + ", SalesKey long")
    lines = spark.createDataFrame([("O1", 20160101, d("1.00"), "C1")], KEY_SCHEMA)
    assert [r.SalesKey for r in facts_sharing_keys(facts, lines).collect()] == [2]
    empty = spark.createDataFrame([], KEY_SCHEMA)
    assert facts_sharing_keys(facts, empty).count() == 0
