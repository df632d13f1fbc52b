"""Wu-Manber passage search against a plain search over all positions."""

from __future__ import annotations

import hashlib
import random
import re

from pondreport.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            size = min(window, len(v))
            for p in {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if size else ():
                for i in range(len(w) - size + 1):
                    if tuple(w[i : i + size]) == p:
                        hit |= set(range(i, i + size))
                        found.add(str(item_id))
        out.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_same_as_plain_search(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["a", "b", "Éa", "9", "the", "Cat", "ŉx"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 2, 3, 9, 10, 11, 40, 25])] + [(9, None), (10, "?!"), (3, "the the the")]
    docs = [(i, text(rng.choice([0, 1, 5, 12, 60]))) for i in range(60)]
    docs += [(100 + i, text(7) + t + " " + text(30)) for i, (_, t) in enumerate(items) if t] + [(200, None), (201, ""), (202, "…"), (202, "…")]
    docs += [(300, text(3000) + items[7][1])]
    left = spark.createDataFrame(docs, "doc_id long, text string")
    right = spark.createDataFrame(items, "item_id long, text string")
    expected = plain(docs, items)
    assert sorted(map(tuple, decontamination.contamination(left, right).collect()), key=str) == expected
    monkeypatch.setattr(decontamination, "GROUP_CHARS", 60)
    assert sorted(map(tuple, decontamination.contamination(left, right).collect()), key=str) == expected


def test_empty_tables_and_extra_columns(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c", "x")], "doc_id long, text string, spans string")
    assert decontamination.contamination(docs, none).collect()[0].contaminated is False
    assert decontamination.without_contaminated(docs, none).collect() == docs.collect()
    one = spark.createDataFrame([(1, "B, c")], "item_id long, text string")
    assert decontamination.without_contaminated(docs, one).count() == 0
    assert decontamination.contamination(docs.limit(0), one).count() == 0
