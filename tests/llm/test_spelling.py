"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pondreport.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def all_pairs(texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        rows[w] = len(near)
    out = []
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, n, rows[w], counts.get(forms[w])))
    return sorted(out)


def found(spark, texts, **settings):
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    return sorted(map(tuple, spelling_variants(rows, **settings).select("word", "form", "root", "n", "n_near", "form_n").collect()))


def crowded_texts():
    """Invented words in which a third share their first half, with letters beyond ASCII."""
    rng = random.Random(7)
    letters = "abä×"
    words = ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(250)]
    words += ["aab" + "".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(150)]
    return [" ".join(rng.choices(words, weights=[1 + i % 17 for i in range(len(words))], k=300)) for _ in range(25)]


@pytest.mark.parametrize("per_index", [40, 20_000])
def test_same_as_all_pairs(spark, per_index):
    texts = [*crowded_texts(), None, "", "x", "Straße STRAßE straße strasse Strasse strasse strase", "z" * 3000 + " " + "z" * 3000 + " " + "z" * 3000]
    assert found(spark, texts, per_index=per_index) == all_pairs(texts)


def test_forms_are_followed_to_the_last(spark):
    # Made-up words: each is one letter from the next, which is twice as frequent.
    words = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb"]
    text = " ".join(" ".join([w] * (3 * 2**i)) for i, w in enumerate(words))
    rows = found(spark, [text, text[:0]])
    assert rows == all_pairs([text])
    assert {r[2] for r in rows} == {"abbbbb"}


def test_no_words(spark):
    assert found(spark, [None, "", "one two"]) == []
    assert found(spark, []) == []
