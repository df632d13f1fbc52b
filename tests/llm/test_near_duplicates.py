"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from pondreport.llm import near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def all_pairs(docs):
    sets = [shingles(t) for _, t in docs]
    root = list(range(len(docs)))
    find = lambda i: i if root[i] == i else find(root[i])
    links = [0] * len(docs)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 5 * len(a & sets[j]) >= 4 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                x, y = sorted((find(i), find(j)))
                root[y] = x
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((d, least[find(i)], links[i]) for i, (d, _) in enumerate(docs))


@pytest.mark.parametrize("block", [4, 256])
def test_same_as_all_pairs(spark, block):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("uvwxyzéü")
    docs = []
    for size, copies, edits in [(200, 40, 5), (60, 30, 2), (400, 10, 12), (30, 6, 1), (3, 4, 0), (1, 3, 0), (120, 60, 0)] + [(80, 1, 0)] * 40:
        base = [word() for _ in range(size)]
        for _ in range(copies):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(size)] = word()
            docs.append((len(docs) + 5, rng.choice([" ", ", "]).join(own)))
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "?!")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, class_id string")
    result = near_duplicates.near_duplicates(rows, block=block)
    assert sorted(map(tuple, result.collect())) == all_pairs(docs)


def test_one_stays_with_repeated_rows(spark):
    text = "one two three four five six seven"
    rows = [(2, text, "a"), (1, text, "b"), (1, text, "b"), (3, "other words", "c"), (4, None, "d"), (5, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shape string")
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert near_duplicates.one_of_each_class(docs.limit(0)).count() == 0
