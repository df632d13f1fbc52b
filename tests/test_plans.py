"""Physical plans: pruned scans, no Python evaluation, no cross products, no unpartitioned windows over facts."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pondreport.plans import log_views, report, sales_views, status


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


JOBS = {
    "pond_status_snapshot": lambda s, d: status.pond_status_snapshot(s, d),
    "running_farms_enriched": lambda s, d: status.running_farms_enriched(s, d),
    "quantity_by_code_item": lambda s, d: sales_views.quantity_by_code_item(s, d),
    "zone_sales_report": lambda s, d: report.zone_sales_report(s, d),
    "monthly_running_farm_count": lambda s, d: status.monthly_running_farm_count(s, d),
    "technician_monthly_activity": lambda s, d: log_views.technician_monthly_activity(s, d),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cross_product(spark, sf001, name):
    text = plan_text(JOBS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_snapshot_reads_only_the_columns_it_needs(spark, sf001):
    text = plan_text(status.pond_status_snapshot(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        assert "remark" not in schema and "water_color" not in schema


def test_sales_scan_is_pruned(spark, sf001):
    text = plan_text(sales_views.quantity_by_code_item(spark, sf001))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", text):
        assert "settle" not in schema and "customer_name" not in schema


def test_pond_windows_are_partitioned(spark, sf001):
    text = plan_text(status.pond_status_changes(spark, sf001))
    arguments = re.findall(r"\(\d+\) Window\nInput[^\n]*\nArguments: ([^\n]*)", text)
    assert arguments
    assert all("windowspecdefinition(customer" in a for a in arguments)
    # Row-level windows are split by day as well as by pond.
    assert any("_day" in a and "row_no" in a for a in arguments)


def test_rows_of_a_busy_pond_are_dealt_by_day(spark, sf001):
    """Row-level windows read an exchange on pond and day, not one on the pond alone."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(status.pond_status_changes(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: ([^\n]*)\nArguments: hashpartitioning\(([^)]*)\)", text)
    dealt = [keys for columns, keys in exchanges if "row_no" in columns]
    assert dealt and all("_day" in keys for keys in dealt)
