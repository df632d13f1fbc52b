"""Cycle lengths and yields against plain computations over invented cycles."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pondreport.operators import cleaning, cycles

CYCLE = "species string, days int, ended_full boolean"


def test_share_in_culture_same_as_plain_computation(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "", "b"]), rng.randint(0, 12), rng.random() < 0.6) for _ in range(200)] + [("open", 5, False), ("c", 4, True)]
    expected = []
    for species in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == species and r[1] > 0]
        share = 1.0
        for days in sorted({r[1] for r in own if r[2]}):
            risk = sum(r[1] >= days for r in own)
            done = sum(r[1] == days and r[2] for r in own)
            share *= 1 - done / risk
            expected.append((species, days, risk, done, pytest.approx(share)))
    found = cycles.time_to_harvest(spark.createDataFrame(rows, CYCLE)).collect()
    assert sorted(map(tuple, found)) == sorted(expected, key=lambda r: r[:2])


def test_cycle_summary_counts_repeated_rows_once(spark):
    row = {"customer": "A", "farm": "F", "pond": "1", "area": "2", "harvest_type": "", "harvest_kg": "", "species_culture": ""}
    log = [
        row | {"row_no": 1, "date": "2024-01-01", "species_culture": " Monodon "},
        row | {"row_no": 3, "date": "2024-02-01", "harvest_type": "partial", "harvest_kg": "1,000"},
        row | {"row_no": 2, "date": "2024-02-01", "harvest_type": "partial", "harvest_kg": "1,000"},
        row | {"row_no": 4, "date": "2024-03-01", "harvest_type": "Full", "harvest_kg": "500"},
        row | {"row_no": 5, "date": "2024-03-02", "area": "n/a"},
    ]
    raw = spark.createDataFrame([tuple(r[c] for c in (*row, "row_no", "date")) for r in log], [*row, "row_no", "date"])
    found = cycles.cycle_summary(cleaning.conform_pond_log(cycles.without_repeats(raw))).orderBy("cycle_no").collect()
    assert [(r.days, r.ended_full, r.species, r.area, r.harvested_kg) for r in found] == [(60, True, "monodon", 2, 1500), (0, False, "", 0, 0)]


def test_yields_are_compared_within_seasons(spark):
    day = lambda text: dt.date.fromisoformat(text)
    columns = "customer string, farm string, start_date date, days int, ended_full boolean, species string, area double, harvested_kg double"
    rows = [
        ("A", "F", day("2024-01-10"), 90, True, "s", 2.0, 8.0),  # bought on the last day that counts
        ("A", "F", day("2024-01-09"), 90, True, "s", 1.0, 2.0),  # one day too early
        ("B", "G", day("2024-02-01"), 90, True, "s", 1.0, 4.0),
        ("B", "G", day("2024-05-01"), 90, True, "s", 1.0, 9.0),  # nothing to compare with in its quarter
        ("A", "F", day("2024-01-10"), 29, True, "s", 1.0, 99.0),
        ("A", "F", day("2024-01-10"), 90, False, "s", 1.0, 99.0),
        ("A", "F", day("2024-01-10"), 90, True, "s", 0.0, 99.0),
    ]
    sales = spark.createDataFrame(
        [("PRO-1", "C1", 1.0, dt.datetime(2024, 2, 8, 12)), ("PRO-1", "C2", -1.0, dt.datetime(2024, 2, 8)), ("FEED", "C2", 1.0, dt.datetime(2024, 2, 8))],
        "item_no string, customer_code string, quantity_value double, ts timestamp_ntz",
    )
    dimension = spark.createDataFrame([("A", "F", "C1"), ("B", "G", "C2")], "customer string, farm string, customer_code string")
    found = cycles.probiotic_yield_effect(spark.createDataFrame(rows, columns), sales, dimension).collect()
    assert list(map(tuple, found)) == [("s", 1, 2, 4.0, 3.0)]


def test_purchases_count_from_the_start_for_thirty_days(spark):
    start = dt.date(2024, 3, 1)
    day = lambda n: start + dt.timedelta(days=n)
    cycles_of = spark.createDataFrame([(f"C{a}:{b}", day(a)) for a in range(35) for b in range(-2, 33)], "customer_code string, start_date date")
    bought = spark.createDataFrame([(f"C{a}:{b}", day(a + b)) for a in range(35) for b in range(-2, 33)], "customer_code string, day date")
    found = cycles.bought_within(cycles_of, bought, 30).collect()
    assert len(found) == 35 * 35 and all(r["treated"] == (0 <= int(r["customer_code"].split(":")[1]) < 30) for r in found)
