"""Importance resampling: models, exact selection, and the effect on junk."""

from __future__ import annotations

import random

import pytest

from pondreport.llm import resampling


def test_kth_largest(spark):
    rng = random.Random(1)
    values = [rng.choice([0.5, rng.random() * 1e6, -rng.random()]) for _ in range(500)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 250, 499, 500):
        assert resampling.kth_largest(table, "v", k) == sorted(values)[-k]


def test_junk_is_drawn_rarely(spark):
    rng = random.Random(2)
    good, junk = ["river", "stone", "walks", "under", "light", "green"], ["buy", "click", "free", "win"]
    rows = [(i, " ".join(rng.choice(junk if i % 5 == 0 else good) for _ in range(100))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 400, 2)] + [(None, None)], "doc_id long, quality int")
    result = {r.doc_id: r for r in resampling.resample(docs, labels).collect()}
    assert sum(result[i].selected for i in range(0, 400, 5)) <= 8
    assert sum(result[i].selected for i in range(400) if i % 5) >= 312
    assert result[0].n_grams == 199 and result[1000].log_importance == 0


def test_ratio_is_that_of_the_models(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, "c", False)], "doc_id long, text string, target boolean")
    counts = {r.cell: (r.raw, r.target) for r in resampling.count_ngrams(docs).where("raw > 0").collect()}
    assert sorted(counts.values()) == [(1, 0), (1, 1), (1, 1), (1, 1)]
    ratios = resampling.log_ratios(resampling.count_ngrams(docs))
    score = {r.doc_id: r.log_importance for r in resampling.importance(docs, ratios).collect()}
    assert score[1] == pytest.approx(sum(ratios[c] for c, (_, t) in counts.items() if t)) and score[1] > 0 > score[2]


def test_nothing(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    assert resampling.resample(docs, labels).count() == 0
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert resampling.resample(one, labels).collect()[0].selected


def test_repeated_rows_count_once(spark):
    texts = [(i, f"some words of text number {i} " * (i + 1), 0.5, True) for i in range(8)]
    docs = spark.createDataFrame([*texts, *texts[:5], *texts[:5], (None, "x", 0.0, None), (None, None, 0.0, None)], "doc_id bigint, text string, key double, selected boolean")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id bigint, quality int")
    rows = resampling.resample(docs, labels).collect()
    drawn = {r.doc_id for r in rows if r.selected}
    assert len(rows) == 20 and len(drawn) in (4, 5)  # half of eight documents and the rows without id
    assert all(r.selected == (r.doc_id in drawn) for r in rows)
