"""Sheets read by header from CSV, JSON and Parquet give the same report; the zone CSVs read back."""

from __future__ import annotations

import csv
import glob
import json
import os
import tempfile

from pondreport.plans import report
from pondreport.plans.inputs import load
from pondreport.sources.sheets import read_sheet, snake_case
from tests.fixtures import GOLDEN_CSV, GOLDEN_PARAMS, Sheets

# Headers as the sheets show them, so the readers must match by name after snake-casing.
DISPLAY = {
    "customer": "Customer", "farm": "Farm Name with Code", "pond": "Pond Number", "date": "Date",
    "harvest_type": "Harvest Type", "harvest_type_2": "Harvest Type 2", "deleted": "Deleted", "harvest_status": "Harvest Status",
    "customer_name": "Customer Name", "farm_name_with_code": "Farm Name with Code", "zone": "Zone",
    "customer_code": "Customer Code", "customer_id": "Customer ID", "item_no": "Item No.",
    "item_description": "Item Description", "quantity": "Quantity", "row_no": "row_no",
}


def _write_csv(path: str, columns: list[str], rows: list[list], reverse: bool) -> None:
    headers = [DISPLAY.get(c, c) for c in columns]
    order = list(reversed(range(len(columns)))) if reverse else list(range(len(columns)))
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle)
        writer.writerow([headers[i] for i in order])
        for r in rows:
            writer.writerow(["" if r[i] is None else r[i] for i in order])


def test_snake_case_headers():
    assert snake_case("Item No.") == "item_no"
    assert snake_case("Expect Harvest (KG)") == "expect_harvest_kg"
    assert snake_case("Farm Name with Code") == "farm_name_with_code"


def test_csv_sheets_by_header_give_the_golden_report(spark):
    sheets = Sheets()
    folder = tempfile.mkdtemp(prefix="csv-sheets-")
    # Columns are written in reverse order: binding must be by header, not position.
    _write_csv(os.path.join(folder, "pond_log.csv"), sheets.log_columns, sheets.log, reverse=True)
    _write_csv(os.path.join(folder, "customer_list.csv"), sheets.customer_columns, sheets.customers, reverse=True)
    _write_csv(os.path.join(folder, "sales_details.csv"), sheets.sales_columns, sheets.sales, reverse=False)
    run = report.ZoneReport.build(load(spark, folder, "csv"), **GOLDEN_PARAMS)
    out = tempfile.mkdtemp(prefix="csv-out-")
    with open(run.write_csv(out), encoding="utf-8") as handle:
        text = handle.read()
    # Blank CSV cells arrive as null and are treated as blank text.
    assert text == GOLDEN_CSV


def test_json_sheets_give_the_golden_report(spark):
    sheets = Sheets()
    folder = tempfile.mkdtemp(prefix="json-sheets-")
    for name, columns, rows in (("pond_log", sheets.log_columns, sheets.log), ("customer_list", sheets.customer_columns, sheets.customers), ("sales_details", sheets.sales_columns, sheets.sales)):
        with open(os.path.join(folder, f"{name}.json"), "w", encoding="utf-8") as handle:
            for r in rows:
                handle.write(json.dumps({DISPLAY.get(c, c): v for c, v in zip(columns, r)}) + "\n")
    run = report.ZoneReport.build(load(spark, folder, "json"), **GOLDEN_PARAMS)
    out = tempfile.mkdtemp(prefix="json-out-")
    with open(run.write_csv(out), encoding="utf-8") as handle:
        assert handle.read() == GOLDEN_CSV


def test_row_numbers_follow_file_order_when_absent(spark):
    folder = tempfile.mkdtemp(prefix="no-row-no-")
    path = os.path.join(folder, "sheet.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("Name\n" + "".join(f"r{i}\n" for i in range(500)))
    df = read_sheet(spark, path, "csv")
    got = [r["name"] for r in df.orderBy("row_no").collect()]
    assert got == [f"r{i}" for i in range(500)]
    assert df.select("row_no").distinct().count() == 500


def test_zone_csv_export_reads_back(spark):
    data = Sheets().write()
    out = os.path.join(tempfile.mkdtemp(prefix="zones-"), "tables")
    report.zone_csv_export(spark, data, export_dir=out, **GOLDEN_PARAMS)
    north = glob.glob(os.path.join(out, "zone=North", "*.csv"))
    assert north
    with open(north[0], encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines[0] == 'Customer Name,Farm Name with Code,Zyme,"Bio 1.5, L",Clear,Total'
    assert sorted(lines[1:]) == ["Ash,A1,7,4,0,11", "Birch,B1,2.5,0,0,2.5"]


def test_csv_cells_keep_their_line_breaks(spark, scratch):
    rows = [("1", 'a "quoted", first\nsecond line '), ("2", "plain")]
    spark.createDataFrame(rows, "id string, remark string").coalesce(1).write.options(header=True, quoteAll=True, escape='"', ignoreTrailingWhiteSpace=False).csv(scratch + "/export.csv")
    found = read_sheet(spark, scratch + "/export.csv", "csv").orderBy("row_no").select("id", "remark").collect()
    assert [tuple(r) for r in found] == rows
