"""The recurrent network: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pondreport.llm import language


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    network = language.Network.new(["a", "b", "c"], 4, rng)
    for side in (network.forward, network.backward):
        side.table, side.recurrent = side.table.astype(np.float64), side.recurrent.astype(np.float64)
    network.output = network.output.astype(np.float64)
    steps, truth = rng.choice(np.frombuffer(b"ab zq.", np.uint8), (7, 5)), np.array([0, 1, 2, 1, 0])

    def loss():
        weight = language._LETTER[steps]
        return -(np.log(network.label(steps)[:, truth, np.arange(5)]) * weight).sum() / weight.sum()

    for w, g in zip(network.weights(), network.loss_gradients(steps, truth)):
        for at in [np.unravel_index(np.argmax(np.abs(g)), g.shape), (0, g.shape[1] - 1)]:
            old = w[at]
            w[at] = old + 1e-3
            up = loss()
            w[at] = old - 1e-3
            down = loss()
            w[at] = old
            assert g[at] == pytest.approx((up - down) / 2e-3, rel=0.02, abs=2e-5)


def test_held_out_accuracy_and_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = "doc_id % 3 = 1"
    network = language.train_on(docs.where(f"not ({held})"))
    both = language.predict(docs.where(held), network).join(docs, "doc_id")
    assert both.where("lang_pred = lang").count() >= 0.98 * both.count()
    odd = spark.createDataFrame([(1, None, "s"), (2, "", "s"), (3, "12 !? ²", "s"), (4, "12 !? ²", "s"), (5, "the and with " * 60_000, "s")], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(odd, network).collect()}
    assert all(found[i] == ("und", 0) for i in (1, 2, 3, 4)) and found[5][0] == "en"
    assert [r.doc_id for r in language.with_known_language(odd, network).collect()] == [5]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    network = language.train_on(docs)
    assert language.predict(docs, network).collect()[0].lang_pred == "und"
    assert language.predict(docs.limit(0), network).count() == 0
