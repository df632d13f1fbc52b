"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pondreport.llm.super_minhash import duplicate_components, signatures


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def all_pairs(docs):
    sets = [shingles(t) for _, t in docs]
    root = list(range(len(docs)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            same = docs[i][0] == docs[j][0]
            if same or a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((d, len(s), least[find(i)], d == least[find(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets)))


def found(spark, docs, **settings):
    rows = spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "doc_id bigint, text string, node int, shape string")
    return sorted(map(tuple, duplicate_components(rows, **settings).collect()))


def near_copies(rng, base, count, changes):
    """Copies of a text with some words replaced."""
    out = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("block", [5, 256])
def test_same_as_all_pairs(spark, block):
    rng = random.Random(5)
    word = lambda: f"W{rng.randrange(500)}"
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(40)]
    for size, copies, changes in ((80, 60, 2), (120, 30, 5), (200, 30, 12)):
        texts += near_copies(rng, [word() for _ in range(size)], copies, changes)
    texts += ["One two", "one TWO", "one", "one", "", None, " \t\n", "a b c", "x " * 30000, "x " * 20000]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert found(spark, docs, block=block) == all_pairs(docs)


def test_repeated_and_missing_ids(spark):
    a, b, c = "one two three four", "five six seven eight", "nine ten eleven twelve"
    docs = [(5, a), (5, a), (3, b), (5, b), (9, c), (9, None), (7, c)]
    assert found(spark, docs) == all_pairs(docs)
    rows = spark.createDataFrame([(None, a), (None, a), (4, a)], "doc_id bigint, text string")
    assert {tuple(r) for r in duplicate_components(rows).collect()} == {(None, 2, None, True), (4, 2, 4, True)}


def test_no_documents(spark):
    assert found(spark, []) == []


def test_signatures_estimate_similarity_with_less_spread():
    rng = np.random.default_rng(6)
    errors = []
    for _ in range(300):
        pool = rng.integers(1, 2**63, 40, dtype=np.uint64)
        a, b = signatures([pool[:30], pool[10:]], 64)  # 20 of 40 elements shared
        errors.append((a == b).mean() - 0.5)
    assert abs(np.mean(errors)) < 0.01
    assert np.var(errors) < 0.75 * 0.25 / 64  # independent minima: 0.25 / 64


def test_long_sets_stop_early_with_the_same_signature():
    pool = np.random.default_rng(8).integers(1, 2**63, 5000, dtype=np.uint64)
    alone = signatures([pool], 80)
    assert (signatures([pool[:3], pool, pool[:50]], 80)[1] == alone[0]).all()
    assert (alone >> np.uint64(32) == 0).all()
