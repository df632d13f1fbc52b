"""No limit on items, chain lengths, splits or exponents."""

from __future__ import annotations

import random
from decimal import Decimal

from pondreport.functions import parse_quantity, parse_sheet_timestamp
from pondreport.functions.parse import is_readable_quantity
from pondreport.operators.components import connected_components
from pondreport.plans import report
from pondreport.sources.sheets import read_sheet
from tests.fixtures import GOLDEN_CSV, GOLDEN_PARAMS, Sheets


def test_report_with_more_items_than_a_pivot_takes(spark):
    folder = Sheets().write()
    before = spark.conf.get("spark.sql.pivotMaxValues")
    spark.conf.set("spark.sql.pivotMaxValues", "2")
    try:
        lines = report.sectioned_csv_export(spark, folder, **GOLDEN_PARAMS).orderBy("line_no").collect()
        assert "".join(r.line + "\n" for r in lines) == GOLDEN_CSV
        assert report.zone_sales_report(spark, folder, **GOLDEN_PARAMS).count() == 12
    finally:
        spark.conf.set("spark.sql.pivotMaxValues", before)


def test_components_of_a_long_chain_and_a_star(spark):
    nodes = list(range(1000))
    random.Random(1).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) + [(5000, n) for n in range(5001, 5400)] + [(9000, 9000), (9001, None)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in nodes} | {n: 5000 for n in range(5000, 5400)}
    assert len(found) == 1400


def test_exponents_and_trailing_newlines(spark):
    cells = {"1e-99999999": (0, True), "-3e-0000000001": (Decimal("-0.3"), True), "1e99999999": (0, False), "0e99999999": (0, True), "1e3": (1000, True), "7\n": (7, True)}
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", parse_quantity("c").alias("q"), is_readable_quantity("c").alias("ok")).collect()
    assert {r.c: (r.q, r.ok) for r in rows} == cells
    dates = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",), ("1/5/2024\n",)], "c string").select(parse_sheet_timestamp("c").alias("t")).collect()
    assert [r.t is None for r in dates] == [False, True, True]


def test_row_numbers_of_an_export_in_many_splits(spark, scratch):
    table = spark.range(0, 20_000, 1, 2).selectExpr("id", "concat('cell ', id) as cell")
    table.write.option("header", "true").csv(f"{scratch}/sheet.csv")
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "1500")
    spark.conf.set(keys[1], "0")
    try:
        sheet = read_sheet(spark, f"{scratch}/sheet.csv", "csv", multiLine="false")
        assert sheet.rdd.getNumPartitions() > 128
        assert all(r.row_no == int(r.id) + 1 for r in sheet.select("row_no", "id").collect())
    finally:
        for k, v in zip(keys, before):
            spark.conf.set(k, v)
