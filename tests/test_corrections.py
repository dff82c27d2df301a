"""Lines in the version delivered last."""

from __future__ import annotations

from tillroll.operators.corrections import current_lines


def test_only_repeated_rows_are_written_and_compared(spark, monkeypatch):
    from tillroll.operators import corrections

    written = {}

    def keep(df, name):
        written[name] = df.count()
        return df

    monkeypatch.setattr(corrections, "stored", keep, raising=False)
    landed = spark.sql("SELECT * FROM VALUES ('a', TIMESTAMP'2016-01-01'), ('b', TIMESTAMP'2016-02-01') AS t(file_name, landed_at)")
    rows = [("East", 1, "a"), ("West", 2, "a"), ("West", 2, "a"), ("East", 3, "a"), ("North", 3, "b"), ("South", 4, "b")]
    staged = spark.createDataFrame(rows, "Region string, RowID long, SourceFile string")
    got = sorted(tuple(r) for r in current_lines(staged, landed).collect())
    assert got == [("East", 1, "a"), ("North", 3, "b"), ("South", 4, "b"), ("West", 2, "a")]
    assert written == {"repeated-rows": 2, "repeated-lines": 4}
