"""Mistyped farm keys against a comparison of all keys."""

from __future__ import annotations

import random

from pondreport.operators.matching import misspelt_farm_keys


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def all_keys(logged, listed):
    out = []
    for key in set(logged) - set(listed):
        near = {o: sum(edits(x.strip().lower(), y.strip().lower()) for x, y in zip(key, o)) for o in listed}
        near = {o: n for o, n in near.items() if n <= 2}
        for o, n in near.items():
            best = all(m > n for p, m in near.items() if p != o)
            out.append((*key, *o, n, best, logged.count(key)))
    return sorted(out)


def mistyped(rng, name):
    """A name with up to two invented typing errors."""
    for _ in range(rng.randint(0, 2)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "é", " "]) + name[at + rng.randint(0, 1) :]
    return name


def test_same_as_comparing_all_keys(spark):
    rng = random.Random(3)
    listed = [(f"Customer {c}", f"Farm {f} F{c}{f}") for c in "ABCD" for f in range(8)]
    listed += [("", ""), ("a", "b"), ("ab", "b"), ("ÄB", "ö"), (" customer a", "farm 1 FA1")]
    logged = [(mistyped(rng, c), mistyped(rng, f)) for c, f in rng.choices(listed, k=300)] + [("", "x"), ("xy", ""), ("b", "a"), ("far", "away")]
    logged += logged[:50]
    frame = lambda keys: spark.createDataFrame(keys, "customer string, farm string")
    rows = misspelt_farm_keys([frame(logged[:200]), frame(logged[200:])], frame(listed)).collect()
    assert sorted(map(tuple, rows)) == all_keys(logged, listed)
