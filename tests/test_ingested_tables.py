"""Reports over ingested tables equal those over the exports, and read only the months they cover."""

from __future__ import annotations

import os

import pytest

from pondreport.operators.sales import SalesBounds, filter_date_range
from pondreport.plans import report, sales_views, status, tables
from pondreport.plans.inputs import load


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    source, target = os.path.join(data_root, "odd"), str(tmp_path_factory.mktemp("ingested"))
    for ingest in (tables.ingest_pond_log, tables.ingest_sales_details, tables.ingest_customer_list):
        ingest(spark, source, output_dir=target)
    return source, target


@pytest.mark.parametrize("job", [report.zone_sales_report, sales_views.quantity_by_code_item, sales_views.report_date_range, status.running_farms_enriched])
def test_same_results(spark, folders, job):
    source, target = folders
    rows = [sorted(map(str, job(spark, folder, fmt=fmt).collect())) for folder, fmt in ((source, "parquet"), (target, "ingested"))]
    assert rows[0] and rows[0] == rows[1]


def test_range_reads_its_months_only(spark, folders):
    source, target = folders
    sales = load(spark, target, "ingested").sales
    bounds = SalesBounds.of(sales)
    assert bounds == SalesBounds.of(load(spark, source).sales)
    month = bounds.data_end.replace(day=1)
    files = {f.split("/")[-2] for f in filter_date_range(sales, month, bounds.data_end).select("_metadata.file_path").distinct().toPandas()["file_path"]}
    assert files == {f"sale_month={month}"}
    plan = filter_date_range(sales, month, bounds.data_end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan


def test_jobs_that_need_exports_say_so(spark, folders):
    with pytest.raises(ValueError, match="needs the export of pond_log"):
        load(spark, folders[1], "ingested").raw_pond_log
