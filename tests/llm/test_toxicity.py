"""The classifier chain on held-out texts."""

from __future__ import annotations

import os
import random

from pondreport.llm import toxicity


def test_held_out_and_odd_rows(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(300)]
    rows, truth = [], {}
    for i in range(1500):
        rude, threat = rng.random() < 0.3, False
        text = [rng.choice(words) for _ in range(rng.randint(10, 200))]
        if rude:
            text[3] = rng.choice(["grumble", "humbug"])
            threat = rng.random() < 0.5
        if threat or rng.random() < 0.1:
            text[5] = "beware"  # a threat only where the text is rude too
        rows.append((i, " ".join(text)))
        truth[i] = (rude, threat)
    rows += [(9000, None), (9001, ""), (9001, ""), (9002, "humbug " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, *truth[i]) for i in range(1000)] + [(None, None, None)], "doc_id long, rude boolean, threat boolean")
    chain = toxicity.train_on(docs, labels, ["rude", "threat"])
    found = {r.doc_id: r for r in toxicity.classify(docs, chain).collect()}
    assert len(found) == 1503 and found[9002].rude and not found[9000].rude
    for k, name in enumerate(["rude", "threat"]):
        right = sum(found[i][name] == truth[i][k] for i in range(1000, 1500))
        assert right >= 480, (name, right)


def test_on_the_document_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.selectExpr("doc_id", "toxic = 1 as toxic")
    chain = toxicity.train_on(docs, labels.where("doc_id % 2 = 0"), ["toxic"])
    held = toxicity.classify(docs, chain).withColumnRenamed("toxic", "said").join(labels.where("doc_id % 2 = 1"), "doc_id")
    both, said, true = held.selectExpr("sum(int(said and toxic))", "sum(int(said))", "sum(int(toxic))").first()
    assert both / said > 0.9 and both / true > 0.8, (both, said, true)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic boolean")
    result = toxicity.classify(docs, toxicity.train_on(docs, labels, ["toxic"])).collect()
    assert not result[0].toxic and result[0].p_toxic < 1e-6
    assert toxicity.classify(docs.limit(0), toxicity.train_on(docs, labels, ["toxic"])).count() == 0
