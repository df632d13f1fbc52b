"""Account briefs against a plain look at the conformed rows, and offers against the most popular items."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal
from glob import glob

import pytest
from pyspark.sql import functions as F

from pondreport.operators.purchasing import receivables_ageing
from pondreport.operators.habits import next_item_offers, purchase_days
from pondreport.plans import sales_views
from pondreport.plans.inputs import load


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_briefs(spark, data_root, scratch, folder):
    source = os.path.join(data_root, folder)
    inputs = load(spark, source)
    ponds, farms, items = defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(Decimal))
    for r in inputs.pond_status.collect():
        ponds[r.customer, r.farm].append(r)
    for r in inputs.running.where("customer_code != ''").collect():
        own = ponds[r.customer, r.farm]
        farms[r.customer_code].append((r.customer, r.farm, sum(p.status != "Full H" for p in own), max(p.latest_ts for p in own).date()))
    sales = inputs.sales.where("ts is not null").collect()
    first = max(r.ts for r in sales).date() - dt.timedelta(days=89)
    for r in sales:
        if r.item_no.strip().upper().startswith("PRO") and r.ts.date() >= first:
            items[r.customer_code][r.item_description.strip()] += r.quantity_value
    owed = {r.customer_code: r.amount_0_30 + r.amount_31_60 + r.amount_61_90 + r.amount_over_90 + r.amount_undated for r in receivables_ageing(inputs.sales).collect()}
    expected = {c: (sorted(f), sorted(items[c].items(), key=lambda x: (-x[1], x[0])), owed.get(c, 0)) for c, f in farms.items()}
    found = sales_views.account_briefs(spark, source, output_dir=scratch + "/out").collect()
    assert {r.customer_code: (list(map(tuple, r.farms)), list(map(tuple, r["items"])), r.open_amount) for r in found} == expected
    written = [json.loads(line) for f in glob(f"{scratch}/out/briefs/*.json") for line in open(f, encoding="utf-8")]
    assert len(found) == len(expected) and sorted(b["customer_code"] for b in written) == sorted(expected)


def test_offers_beat_the_most_popular_items(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.01")
    offers = sales_views.next_item_offers(spark, source, output_dir=scratch + "/out").collect()
    bought = purchase_days(load(spark, source).cycle_sales).collect()
    last = max(r.day for r in bought)
    known, later = defaultdict(set), defaultdict(set)
    for r in bought:
        (later if (last - r.day).days < 90 else known)[r.customer_code].add(r.item)
    popular = [i for i, _ in Counter(i for own in known.values() for i in own).most_common()]
    baseline = sum(i in later[c] for c, own in known.items() for i in [i for i in popular if i not in own][:5])
    assert sum(r.bought for r in offers) >= 2 * baseline > 0
    assert all(r.item not in known[r.customer_code] and r.bought == (r.item in later[r.customer_code]) for r in offers)
    ranks = defaultdict(list)
    for r in offers:
        ranks[r.customer_code].append(r.offer_rank)
    assert {c: sorted(r) for c, r in ranks.items()} == {c: list(range(1, 1 + min(5, len(popular) - len(own)))) for c, own in known.items() if len(own) < len(popular)}
    assert spark.read.parquet(f"{scratch}/out/offers").count() > 0


def test_offers_without_recent_purchases_are_popular_items(spark):
    day = dt.date(2024, 1, 1)
    rows = [("old", "a", day)] + [(f"c{k}", i, day + dt.timedelta(days=300)) for k in range(3) for i in "bcd"[: k + 1]]
    found = next_item_offers(spark.createDataFrame(rows, "customer_code string, item string, day date")).where(F.col("customer_code") == "old")
    assert [(r.offer_rank, r.item) for r in found.orderBy("offer_rank").collect()] == [(1, "b"), (2, "c"), (3, "d")]
