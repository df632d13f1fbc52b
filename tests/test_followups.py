"""Silent ponds and visits after deliveries: any order of arrival gives what a plain look at all rows gives."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from pondreport.plans.inputs import load
from pondreport.functions import parse_saved_at
from pondreport.streaming.followups import delivery_followup_stream, silent_pond_alerts_stream
from tests.growing import copy_sheet, write_part


def arriving(source: str, sheets: tuple[str, ...], seed: int):
    """A folder to which the shuffled rows of ``sheets`` are added in three parts."""
    folder = tempfile.mkdtemp(prefix="arriving-")
    copy_sheet(source, folder, "customer_list")
    parts = []
    for name in sheets:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        order = list(range(table.num_rows))
        random.Random(seed).shuffle(order)
        parts += [(name, k, table.take(order[k::3])) for k in range(3)]
    return folder, sorted(parts, key=lambda p: p[1])


def plain_alerts(rows):
    ponds = {}
    for r in rows:
        if r.saved_at is not None:
            ponds.setdefault((r.customer, r.farm, r.pond), []).append(r)
    clock = max(r.saved_at for own in ponds.values() for r in own)
    out, silence = set(), dt.timedelta(days=14)
    for key, own in ponds.items():
        times = sorted({r.saved_at for r in own})
        for at, after in zip(times, [*times[1:], None]):
            seen = [r for r in own if r.saved_at <= at]
            dated = [r for r in seen if r.ts is not None]
            if (after or clock) - at <= silence or not dated:
                continue
            last = max(dated, key=lambda r: (r.ts, r.row_no))
            kind = (last.harvest_type_2.strip() or last.harvest_type.strip()).lower()
            partial = any("partial" in f"{r.harvest_type} {r.harvest_type_2}".lower() for r in seen)
            if "full" not in kind:
                out.add((*key, at, at + silence, after, "Partial H" if "partial" in kind or partial else "Running"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silent_ponds(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    log = load(spark, source).pond_log.withColumn("saved_at", parse_saved_at("timestamp"))
    expected = plain_alerts(log.select("customer", "farm", "pond", "row_no", "ts", "saved_at", "harvest_type", "harvest_type_2").collect())
    target, parts = arriving(source, ("pond_log",), 1)
    run_dir = tempfile.mkdtemp(prefix="silent-")
    for name, k, table in parts:
        write_part(target, name, k, table)
        found = silent_pond_alerts_stream(spark, target, run_dir=run_dir).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    before = os.listdir(f"{run_dir}/result/changes")
    assert len(silent_pond_alerts_stream(spark, target, run_dir=run_dir).collect()) == len(expected)
    assert os.listdir(f"{run_dir}/result/changes") == before  # no alert is raised again


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visits_after_deliveries(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    inputs = load(spark, source)
    farms, visits, expected = {}, {}, set()
    for r in inputs.dimension.collect():
        farms.setdefault(r.customer_code, []).append((r.customer, r.farm))
    for r in inputs.pond_log.where("ts is not null").select("customer", "farm", "ts").collect():
        visits.setdefault((r.customer, r.farm), set()).add(r.ts.date())
    for r in inputs.sales.where("ts is not null and quantity_value > 0").collect():
        if r.item_no.strip().upper().startswith("PRO") and r.customer_code:
            sold = r.ts.date()
            for farm in farms.get(r.customer_code, ()):
                visit = min((v for v in visits.get(farm, ()) if 0 <= (v - sold).days <= 14), default=None)
                expected.add((*farm, r.customer_code, sold, visit, visit and (visit - sold).days))
    target, parts = arriving(source, ("pond_log", "sales_details"), 2)
    run_dir = tempfile.mkdtemp(prefix="visits-")
    for at in range(0, len(parts), 2):
        for name, k, table in parts[at : at + 2]:
            write_part(target, name, k, table)
        found = delivery_followup_stream(spark, target, run_dir=run_dir).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
