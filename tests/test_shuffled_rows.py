"""Long rows stay where they are read if short ones tell what is needed."""

from __future__ import annotations

import datetime as dt

from pondreport.operators import habits
from pondreport.operators.quality import repeated_rows
from pondreport.sources.sheets import number_splits


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanged(df) -> str:
    return "\n".join(line for line in plan(df).splitlines() if " Exchange " in line)


def test_repeated_rows_are_grouped_by_a_digest(spark):
    rows = [(1, "A", "x", None), (2, "A", "x", None), (3, "A", "x", ""), (4, "B", "ab", "c"), (5, "B", "a", "bc"), (6, "A", "x", None)]
    found = repeated_rows(spark.createDataFrame(rows, "row_no bigint, farm string, remark string, issues string"), ["farm"])
    assert found.collect() == [(1, 3, "A")]
    assert "farm" in exchanged(found) and "remark" not in exchanged(found)


def test_rows_are_numbered_without_a_shuffle(spark):
    placed = spark.createDataFrame([("f2", 7, "x"), ("f1", 3, "y"), ("f1", 4, "z")], "file string, _within bigint, remark string")
    numbered = number_splits(placed, ["file"], 10)
    assert "remark" not in exchanged(numbered) and "SortMergeJoin" not in plan(numbered)
    assert sorted(map(tuple, numbered.collect())) == [("x", 13), ("y", 11), ("z", 12)]


def test_many_purchases_are_scored_in_more_tasks(spark, monkeypatch):
    bought = spark.createDataFrame([(f"C{c}", f"item {i}", dt.date(2024, 1, 1 + i)) for c in range(12) for i in range(9) if c % (i + 2)], "customer_code string, item string, day date")
    expected = sorted(map(tuple, habits.next_item_offers(bought).collect()))
    monkeypatch.setattr(habits, "SCORED_BY_A_TASK", 5)
    assert expected and sorted(map(tuple, habits.next_item_offers(bought).collect())) == expected
