"""Lines whose key may occur in another file, and what a load stores on the way."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.dimensions import build_calendar
from tillroll.operators.loading import MATCH_KEY, classify_lines, plan_batch
from tillroll.operators.shared_keys import key_hash, marked
from tillroll.schemas import LINE_FIELDS

KEYS = "OrderID string, DateKey int, Sales decimal(10,2), CustomerID string"


def test_every_key_among_the_hashes_is_marked_and_few_others(spark):
    keys = spark.range(20_000).selectExpr("IF(id % 7 = 0, NULL, id) AS a", "CAST(id AS string) AS b", "id")
    hashes = keys.where("id % 4 = 0").select(key_hash(["a", "b"]).alias("hash"))
    found = marked(keys, ["a", "b"], hashes, "known").groupBy("known", (keys.id % 4 == 0).alias("among")).count().collect()
    counts = {(r.known, r.among): r["count"] for r in found}
    assert counts[True, True] == 5_000
    assert (False, True) not in counts
    assert counts[False, False] > 14_900


def test_only_lines_with_a_repeated_key_are_shuffled(spark):
    row = ("O1", 20160101, Decimal("1.00"), None)  # made up for the test
    lines = [(*row, "Office", "Paper", 1), (*row, "Office", "Paper", 1), (*row, "Office", "Paper", 2)]
    lines += [("O2", None, None, "C2", "Office", "Paper", 2), ("O3", None, None, "C3", None, "Paper", 2)]
    staged = spark.createDataFrame(lines, KEYS + ", Category string, SubCategory string, LoadOrder int")
    stored = spark.createDataFrame([("O2", None, None, "C2")], KEYS)
    for facts, of_second in ((None, "fact"), (stored, "replayed")):
        for small in (False, True):
            got = classify_lines(staged, facts, small).select("OrderID", "LoadOrder", "Fate").collect()
            assert sorted(map(tuple, got)) == [
                ("O1", 1, "fact"), ("O1", 1, "fact"), ("O1", 2, "replayed"), ("O2", 2, of_second), ("O3", 2, "no_category"),
            ]
    many = spark.range(5_000).selectExpr(
        "CAST(id AS string) AS OrderID", "1 AS DateKey", "CAST(1 AS decimal(10,2)) AS Sales", "'C' AS CustomerID",
        "'Office' AS Category", "'Paper' AS SubCategory", "CAST(id % 9 AS int) AS LoadOrder",
    )
    plan = classify_lines(many)
    assert plan.count() == 5_000
    assert MATCH_KEY[0] in plan.columns
    # The lines that no other file repeats reach the result without an exchange of their own.
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "Range (0, 5000" in text.split("Union")[1]


def test_lines_are_checked_and_typed_in_one_pass(spark):
    names = [name for name, _, _ in LINE_FIELDS]
    row = {"order_id": "O1", "order_date": "1/2/2016", "category": "Office", "sub_category": "Paper", "sales": "1.005", "quantity": "2"}
    text = [F.lit(row.get(name)).cast("string").alias(name) for name in names if name != "row_id"]
    sound = spark.range(3).select(F.col("id").alias("row_id"), *text, F.lit("sales_a.csv").alias("source_file"))
    broken = sound.withColumns({"source_file": F.lit("sales_b.csv"), "quantity": F.lit("two"), "order_date": F.lit("1/2/1999")})  # made up for the test
    files = spark.createDataFrame([("sales_a.csv", 1), ("sales_b.csv", 2)], "SourceFile string, LoadOrder int")
    plan = plan_batch(sound.union(broken), files, build_calendar(spark, "2016-01-01", "2016-12-31"), "2016-01-01", "2016-12-31", numbered=False)
    assert {(r.SourceFile, r.RowID, r.Column, r.Code) for r in plan.violations.collect()} == {
        ("sales_b.csv", i, *problem) for i in range(3) for problem in (("quantity", "number"), ("order_date", "calendar"))
    }
    assert [(r.SourceFile, r.Sales) for r in plan.new_facts.collect()] == [("sales_a.csv", Decimal("1.01"))] * 3
    # Neither reads the text of the lines again.
    for result in (plan.violations, plan.new_facts):
        assert "order_date" not in result._jdf.queryExecution().analyzed().toString()
