"""The zone report on a hand-checked fixture, and one change per edge case."""

from __future__ import annotations

import pytest

from pondreport.plans import report
from pondreport.plans.inputs import load
from tests.fixtures import GOLDEN_CSV, GOLDEN_PARAMS, GOLDEN_STATUS, Sheets


def csv_text(spark, data_dir, scratch, **params) -> str | None:
    run = report.build_report(spark, data_dir, **{**GOLDEN_PARAMS, **params})
    path = run.write_csv(scratch)
    if path is None:
        return None
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def lines_text(spark, data_dir, **params) -> str:
    df = report.sectioned_csv_export(spark, data_dir, **{**GOLDEN_PARAMS, **params})
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    return "".join(r["line"] + "\n" for r in rows)


def farm_totals(spark, data_dir, **params) -> dict:
    long = report.zone_sales_report(spark, data_dir, **{**GOLDEN_PARAMS, **params})
    return {(r["zone"], r["customer"], r["farm"]): r["total"] for r in long.collect()}


def cell(spark, data_dir, farm, item, **params) -> float:
    long = report.zone_sales_report(spark, data_dir, **{**GOLDEN_PARAMS, **params})
    [value] = [r["quantity"] for r in long.collect() if r["farm"] == farm and r["item"] == item]
    return value


def test_golden_statuses(spark):
    inputs = load(spark, Sheets().write())
    got = {(r["customer"], r["farm"], r["pond"]): r["status"] for r in inputs.pond_status.collect()}
    assert got == GOLDEN_STATUS
    running = {(r["customer"], r["farm"]) for r in inputs.farm_summary.where("is_running").collect()}
    assert ("Cedar", "K1") not in running and len(running) == 6


def test_golden_csv_file(spark, scratch):
    assert csv_text(spark, Sheets().write(), scratch) == GOLDEN_CSV


def test_golden_numbered_lines_match_file(spark):
    assert lines_text(spark, Sheets().write()) == GOLDEN_CSV


def test_golden_long_form(spark):
    long = report.zone_sales_report(spark, Sheets().write(), **GOLDEN_PARAMS)
    rows = {(r["zone"], r["zone_pos"], r["customer"], r["farm"], r["item_pos"], r["item"]): (r["quantity"], r["total"]) for r in long.collect()}
    assert len(rows) == 12
    assert rows[("North", 1, "Ash", "A1", 1, "Zyme")] == (7.0, 11.0)
    assert rows[("South", 2, "Elm", "E1", 3, "Clear")] == (0.0, 0.0)
    assert rows[("North", 1, "Birch", "B1", 1, "Zyme")] == (2.5, 2.5)


def test_latest_row_wins_date_ties(spark):
    sheets = Sheets()
    sheets.log.append([16, "Fir", "F1", "1", "2024-01-01", "Full", "", "", ""])
    inputs = load(spark, sheets.write())
    status = {(r["farm"], r["pond"]): r["status"] for r in inputs.pond_status.collect()}
    assert status[("F1", "1")] == "Full H"


def test_not_full_counts_as_full(spark):
    inputs = load(spark, Sheets().set("log", 15, "harvest_type", "not full").write())
    status = {(r["farm"], r["pond"]): r["status"] for r in inputs.pond_status.collect()}
    assert status[("F1", "1")] == "Full H"


def test_farm_key_matches_exactly(spark):
    totals = farm_totals(spark, Sheets().set("customers", 3, "customer_name", "birch").write())
    assert not any(farm == "B1" for _, _, farm in totals)


def test_all_farms_when_no_zone(spark):
    sheets = Sheets()
    for r in sheets.customers:
        r[3] = ""
    totals = farm_totals(spark, sheets.write())
    assert {zone for zone, _, _ in totals} == {"All Farms"}
    assert len(totals) == 6
    assert totals[("All Farms", "Dill", "D1")] == 1.0


def test_end_bound_is_midnight(spark):
    sheets = Sheets()
    for r in sheets.sales:
        if r[1] != "bad":
            r[1] = r[1] + (" 10:00:00" if r[0] == 3 else " 00:00:00")
    data = sheets.write()
    assert cell(spark, data, "A1", "Zyme") == 10.0
    assert cell(spark, data, "A1", "Zyme", whole_end_day=True) == 7.0


def test_padded_description_is_lost_unless_trimmed(spark):
    data = Sheets().set("sales", 1, "item_description", "Zyme ").write()
    assert cell(spark, data, "A1", "Zyme") == -3.0
    assert cell(spark, data, "A1", "Zyme", trim_items=True) == 7.0


def test_padded_sales_code_never_matches(spark):
    totals = farm_totals(spark, Sheets().set("sales", 5, "customer_code", " C2").write())
    assert totals[("North", "Birch", "B1")] == 0.0


def test_us_dates_parse(spark, scratch):
    assert csv_text(spark, Sheets().set("sales", 5, "date", "1/11/2024").write(), scratch) == GOLDEN_CSV


@pytest.mark.parametrize("bad", ["", "nan", "5d", "inf", None])
def test_unreadable_quantity_is_zero(spark, scratch, bad):
    assert csv_text(spark, Sheets().set("sales", 4, "quantity", bad).write(), scratch) == GOLDEN_CSV


def test_item_named_total_gets_suffix(spark, scratch):
    text = csv_text(spark, Sheets().set("sales", 7, "item_description", "Total").write(), scratch)
    assert text.splitlines()[3] == 'Customer Name,Farm Name with Code,Zyme,"Bio 1.5, L",Total_3,Total'


def test_zone_title_with_comma_is_quoted(spark, scratch):
    sheets = Sheets()
    sheets.set("customers", 1, "zone", "North, coast").set("customers", 3, "zone", "North, coast")
    text = csv_text(spark, sheets.write(), scratch)
    assert text.splitlines()[2] == '"North, coast"'


def test_missing_zone_column_is_an_error(spark):
    sheets = Sheets()
    idx = sheets.customer_columns.index("zone")
    sheets.customer_columns.pop(idx)
    for r in sheets.customers:
        r.pop(idx)
    with pytest.raises(ValueError, match="zone"):
        report.build_report(spark, sheets.write(), **GOLDEN_PARAMS)


def test_no_valid_sales_date_is_an_error(spark):
    sheets = Sheets()
    for r in sheets.sales:
        r[1] = "bad"
    with pytest.raises(ValueError, match="no valid dates"):
        report.build_report(spark, sheets.write())


def test_reversed_range_is_an_error(spark):
    with pytest.raises(ValueError, match="after"):
        report.build_report(spark, Sheets().write(), start="2024-01-31", end="2024-01-01")


def test_no_sales_gives_empty_report(spark, scratch):
    sheets = Sheets()
    sheets.sales = []
    data = sheets.write()
    assert report.zone_sales_report(spark, data).count() == 0
    assert csv_text(spark, data, scratch) is None


def test_all_deleted_log_gives_empty_report(spark, scratch):
    sheets = Sheets()
    for r in sheets.log:
        r[7] = "TRUE"
    data = sheets.write()
    assert report.zone_sales_report(spark, data, **GOLDEN_PARAMS).count() == 0
    assert csv_text(spark, data, scratch) is None


def test_unknown_prefix_gives_empty_report(spark, scratch):
    data = Sheets().write()
    assert report.zone_sales_report(spark, data, prefix="ZZZ", **GOLDEN_PARAMS).count() == 0
    assert csv_text(spark, data, scratch, prefix="ZZZ") is None


def test_empty_zone_selection_gives_empty_report(spark, scratch):
    data = Sheets().write()
    assert report.zone_sales_report(spark, data, zones=[], **GOLDEN_PARAMS).count() == 0
    assert csv_text(spark, data, scratch, zones=[]) is None


def test_explicit_zone_order(spark):
    long = report.zone_sales_report(spark, Sheets().write(), zones=["South", "Nowhere", "North"], **GOLDEN_PARAMS)
    assert {(r["zone"], r["zone_pos"]) for r in long.collect()} == {("South", 1), ("North", 2)}


def test_input_checks_order_and_values(spark):
    checks = report.input_checks(spark, Sheets().write(), **GOLDEN_PARAMS)
    got = [(r["check_pos"], r["check"], r["observed"], r["passed"]) for r in checks.orderBy("check_pos").collect()]
    assert got == [
        (1, "customer_columns", 0, True),
        (2, "sales_rows", 11, True),
        (3, "sales_dates", 10, True),
        (4, "running_farms", 6, True),
        (5, "matching_sales", 8, True),
    ]
