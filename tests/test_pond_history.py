"""Statuses of ponds over time, over odd rows: undated, repeated and without a key."""

from __future__ import annotations

import datetime as dt

from pondreport.operators import ponds
from tests.test_shuffled_rows import exchanged, plan

SCHEMA = "row_no bigint, customer string, farm string, pond string, ts timestamp_ntz, harvest_type string, harvest_type_2 string"


def log_of(spark, rows):
    return spark.createDataFrame([(n, "Ash", farm, pond, ts and dt.datetime.fromisoformat(ts), first, second) for n, farm, pond, ts, first, second in rows], SCHEMA)


# Made up for the test.
ODD_LOG = [
    (1, "A1", "1", "2024-01-05", "", ""),
    (2, "A1", "1", "2024-01-05", "Full", None),
    (3, "A1", "1", "2024-04-01", "", "partial"),
    (4, "A1", "1", "2024-04-02", None, None),
    (5, "A1", "2", None, "Partial", ""),
    (6, "A1", "2", "2024-02-01", "", ""),
    # One number, time and pond, but not one harvest type.
    (7, "A2", "1", "2024-01-09", "Full", ""),
    (7, "A2", "1", "2024-01-09", "", ""),
    (8, "A2", "1", "2024-03-09", "not full", "Partial, full"),
    (8, "A2", "1", "2024-03-09", "not full", "Partial, full"),
    (9, "A3", None, "2024-01-01", "", ""),
    (10, "A4", "1", None, "", ""),
]


def test_month_end_statuses_over_odd_rows(spark):
    steps = ponds.monthly_status_steps(log_of(spark, ODD_LOG)).select("farm", "pond", "month", "prev_status", "status")
    day = dt.date.fromisoformat
    assert sorted(map(tuple, steps.collect()), key=str) == [
        ("A1", "1", day("2024-01-01"), None, "Full H"),
        ("A1", "1", day("2024-04-01"), "Full H", "Partial H"),
        ("A1", "2", day("2024-02-01"), None, "Partial H"),
        ("A2", "1", day("2024-01-01"), None, "Running"),
        ("A2", "1", day("2024-03-01"), "Running", "Full H"),
    ]


def test_a_pond_has_one_row_a_month_when_farm_months_are_shuffled(spark):
    months = ponds.running_farm_months(log_of(spark, ODD_LOG))
    assert "month" in exchanged(months)
    assert "_day" not in exchanged(months) and "Join" not in plan(months)
    found = sorted((r.farm, r.month.month) for r in months.collect())
    assert found == [("A1", 2), ("A1", 3), ("A1", 4), ("A2", 1), ("A2", 2)]


def test_status_changes_over_odd_rows(spark):
    # Rows that share their number and time have no order among themselves.
    rows = [r for r in ODD_LOG if r[0] != 7] + [(11, "A1", "1", "2024-04-02", "", ""), (12, "A1", "2", "2024-02-01", "Full", ""), (13, "A1", "2", "2024-02-02", "", "")]
    changes = ponds.pond_status_changes(log_of(spark, rows))
    assert sorted((r.farm, r.pond, r.row_no, r.prev_status, r.status) for r in changes.collect()) == [
        ("A1", "1", 1, "", "Running"),
        ("A1", "1", 2, "Running", "Full H"),
        ("A1", "1", 3, "Full H", "Partial H"),
        ("A1", "2", 6, "", "Partial H"),
        ("A1", "2", 12, "Partial H", "Full H"),
        ("A1", "2", 13, "Full H", "Partial H"),
        ("A2", "1", 8, "", "Full H"),
    ]


def test_log_rows_are_shuffled_once_to_find_status_changes(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = ponds.pond_status_changes(log_of(spark, ODD_LOG))
        changes.collect()
        ran = plan(changes).split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The rows by pond and day, then a row for each day: by pond, and back to its rows.
    reused = ran.count("ReusedExchange")
    assert reused == 1 and ran.count(" Exchange hashpartitioning") - reused == 3


def test_each_row_has_its_status_if_all_are_asked_for(spark):
    log = log_of(spark, ODD_LOG)
    every = ponds.row_statuses(log).where("farm = 'A1'").select("pond", "row_no", "has_partial", "prev_status", "status")
    assert sorted(map(tuple, every.collect())) == [
        ("1", 1, False, "", "Running"),
        ("1", 2, False, "Running", "Full H"),
        ("1", 3, True, "Full H", "Partial H"),
        ("1", 4, True, "Partial H", "Partial H"),
        ("2", 6, True, "", "Partial H"),
    ]


def test_monthly_counts_sum_up_pond_months_once(spark):
    counts = ponds.monthly_status_counts(log_of(spark, ODD_LOG))
    exchanges = exchanged(counts)
    assert "_day" not in exchanges and exchanges.count("pond#") == 2
    assert [(r.month.month, *r[1:]) for r in sorted(counts.collect())] == [
        (1, 2, 1, 0, 1, 1),
        (2, 3, 1, 1, 1, 2),
        (3, 3, 2, 1, 0, 1),
        (4, 3, 1, 2, 0, 1),
    ]
