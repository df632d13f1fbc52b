"""Text measures against a plain count, and the adaptive thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from pondreport.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    w = WORD.findall(text)
    runs = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    covered = {i + k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    rng = random.Random(3)
    parts = ["a", "bc", "É", "中文", " ", " ", "  ", "\n", "\n", "\t", "\x0b", "\x1c", "\x00", "#", "<|>", "[", "]", "$", "x y z "]
    rows = [(i, None if i % 50 == 0 else "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 9, 90]))), "en", "s") for i in range(600)]
    rows += [(1000, "same line\n" * 3000, None, None), (1000, "same line\n" * 3000, None, None)]
    result = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    expected = []
    for i, text, _, _ in rows:
        n = plain(text)
        expected.append((i, *n, n[0] < 50 or 100 * n[4] > 50 * n[0]))
    assert sorted(tuple(r)[:7] for r in result.collect()) == sorted(expected)


def test_thresholds_follow_the_group(spark):
    rng = random.Random(6)
    text = lambda end: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) + end for _ in range(80))
    # Source "code" is full of symbols, source "news" has hardly any.
    rows = [(i, text(""), "en", "news") for i in range(300)] + [(1000 + i, text(" #"), "en", "code") for i in range(300)]
    rows += [(5000, text(" #"), "en", "news"), (5001, text(""), "en", "rare"), (5002, None, "en", "news")]
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept[5000] and kept[5001] and not kept[5002]
    assert all(kept[i] for i, *_ in rows[:600])


def test_verdicts_equal_plain_quantiles(spark):
    """The rule over all values held in memory; few enough texts for the sketches to be exact."""
    rng = random.Random(8)
    odds = lambda x, n: np.log((x + 0.5) / (n - x + 0.5))
    rows = []
    for i in range(180):
        lang, source = rng.choice([("en", "a"), ("en", "a"), ("en", "b"), ("de", "a"), (None, None)])
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 9 if source == "b" else 6))) for _ in range(rng.randint(50, 200))]
        words = [w + "#" * (rng.random() < share) for share in [rng.choice([0, 0, 0.02, 0.9])] for w in words]
        lines = [" ".join(words[k : k + 9]) for k in range(0, len(words), 9)]
        rows.append((i, "\n".join(lines + lines[: rng.choice([0, 0, 0, 4])]), lang, source, "clash"))
    counts = {i: plain(text) for i, text, *_ in rows}
    values = {}
    for i, text, lang, source, _ in rows:
        n, chars, symbols, again, repeats = counts[i]
        if 100 * repeats <= 50 * n:
            values[i] = ((lang, source), (odds(symbols, chars), np.log(chars / n), odds(repeats, n), odds(again, text.count("\n") + 1)))
    members = defaultdict(list)
    for (lang, source), v in values.values():
        for key in ("all", (lang,), (lang, source)):
            members[key].append(v)

    def quartiles(lang, source):
        out = None
        for key in ("all", (lang,), (lang, source)):
            own, n = np.quantile(members[key], [0.25, 0.75], axis=0, method="inverted_cdf"), len(members[key])
            out = own if out is None else (n * own + quality_rules.PARENT_WEIGHT * out) / (n + quality_rules.PARENT_WEIGHT)
        return out

    expected = dict.fromkeys(counts, False)
    for i, (group, v) in values.items():
        low, high = quartiles(*group)
        slack = quality_rules.REACH * np.hypot(high - low, [1, 0.05, 1, 1])
        expected[i] = bool((v <= high + slack).all() and v[1] >= (low - slack)[1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")
    assert {r.doc_id: r.kept for r in quality_rules.apply_rules(docs).collect()} == expected
    assert 20 < sum(expected.values()) < len(values)


def test_nothing(spark):
    assert quality_rules.apply_rules(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
