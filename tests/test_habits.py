"""Level breaks and purchase sequences against exhaustive searches."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from pondreport.operators.habits import buying_level_breaks, followed_by, purchase_sequences, segments

LINE = "item_no string, item_description string, customer_code string, quantity_value decimal(28,6), ts timestamp_ntz"


def all_cuts(values):
    n = len(values)
    penalty = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0
    ranked = []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + penalty * count
            ranked.append((round(cost, 6), count, list(cuts)))
    return min(ranked)[2]


def test_segments_same_as_trying_all_cuts():
    rng = random.Random(2)
    series = [[rng.choice([0, 1, 5, 40]) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    series += [[0] * 8, [0, 0, 0, 0, 50, 50, 50, 50, 50], [7], [1, 2], [9, 9, 0, 0, 9, 9], [50] * 5 + [0] * 5]
    assert [segments([float(x) for x in s]) for s in series] == [all_cuts(s) for s in series]


def lines(spark, bought):
    return spark.createDataFrame([("pro-1", i, c, q, d) for c, i, q, d in bought], LINE)


def test_breaks_fill_months_without_purchases(spark):
    from decimal import Decimal

    when = lambda m: dt.datetime(2023 + m // 12, m % 12 + 1, 28, 23)
    rows = [("A", "x", Decimal(100), when(m)) for m in range(0, 10)] + [("A", "x", Decimal(1), when(3)), ("B", "x", Decimal(2), when(19)), (" ", "x", Decimal(2), when(30))]
    found = sorted(map(tuple, buying_level_breaks(lines(spark, rows)).collect()))
    assert found == [
        ("A", 1, dt.date(2023, 1, 1), dt.date(2023, 10, 1), pytest.approx(100.1)),
        ("A", 2, dt.date(2023, 11, 1), dt.date(2024, 8, 1), 0),
        ("B", 1, dt.date(2024, 8, 1), dt.date(2024, 8, 1), 2),
    ]
    assert buying_level_breaks(lines(spark, [])).collect() == []


def test_sequences_same_as_exhaustive_search(spark):
    from decimal import Decimal

    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1, 5)
    rows = [(f"C{c}", rng.choice("abcd"), Decimal(1), start + dt.timedelta(days=rng.randint(0, 40))) for c in range(25) for _ in range(9)]
    rows += rows[:40] + [("C1", "a", Decimal(-1), start)]
    bought = {}
    for code, item, quantity, when in rows:
        if quantity > 0:
            bought.setdefault(code, set()).add((when.date().toordinal(), item))

    def follows(code, items):
        ends = {d for d, i in bought[code] if i == items[0]}
        for item in items[1:]:
            ends = {d for d, i in bought[code] if i == item and any(1 <= d - e <= 14 for e in ends)}
        return bool(ends)

    count = lambda items: sum(follows(c, items) for c in bought)
    expected, grow = {}, [(i,) for i in "abcd"]
    while grow:
        grow = [(*s, i) for s in grow for i in "abcd" if count((*s, i)) >= 10]
        expected |= {s: (count(s), count(s) / count(s[:-1])) for s in grow}
    found = purchase_sequences(lines(spark, rows), share=0.4).collect()
    assert {tuple(r["items"]): (r["n_codes"], r["confidence"]) for r in found} == expected
    assert len(found) == len(expected) and max(map(len, expected)) > 2
    assert purchase_sequences(lines(spark, [])).collect() == []


def test_daily_purchases_give_one_row_per_sequence(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(60)]
    bought = spark.createDataFrame([("A", i, days) for i in "xy"] + [("B", "x", days[:1]), ("B", "y", days[14:16])], "customer_code string, item string, days array<date>")
    ends = bought.selectExpr("customer_code", "array(item) as items", "days")
    found = {(r["customer_code"], "".join(r["items"])): sorted(r["days"]) for r in followed_by(ends, bought).collect()}
    assert found == {("A", a + b): days[1:] for a in "xy" for b in "xy"} | {("B", "xy"): days[14:15], ("B", "yy"): days[15:16]}
    assert followed_by(ends, bought).count() == len(found)
