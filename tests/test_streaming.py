"""Streaming and incremental jobs: any micro-batch split, and stop/restart, give the batch result."""

from __future__ import annotations

import os
import tempfile

from pondreport.operators import cleaning, ponds
from pondreport.plans import status, tables
from pondreport.plans.inputs import load
from pondreport.streaming import incremental
from tests.growing import copy_sheet, split_sheet, write_part


def _same(a, b) -> None:
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _growing_folder(sf001: str, name: str, parts: int, by_row_no: bool = False):
    folder = tempfile.mkdtemp(prefix="growing-")
    for other in ("pond_log", "sales_details", "customer_list"):
        if other != name:
            copy_sheet(sf001, folder, other)
    return folder, split_sheet(os.path.join(sf001, f"{name}.parquet"), folder, parts, by_row_no)


def test_incremental_append_loads_each_row_once_after_a_stop(spark, sf001):
    expected = tables.ingest_pond_log(spark, sf001).select(*incremental.POND_LOG_TARGET_COLUMNS)
    folder, chunks = _growing_folder(sf001, "pond_log", 3, by_row_no=True)
    target = tempfile.mkdtemp(prefix="append-")
    write_part(folder, "pond_log", 0, chunks[0])
    incremental.pond_log_incremental_append(spark, folder, target_dir=target)
    write_part(folder, "pond_log", 1, chunks[1])
    write_part(folder, "pond_log", 2, chunks[2])
    # A stop after the next batch's data was written but before its progress record.
    load_state = incremental.IncrementalLoad(target)
    raw = spark.read.parquet(os.path.join(folder, "pond_log.parquet"))
    load_state.data.write(cleaning.conform_pond_log(raw.limit(10)), 1)
    got = incremental.pond_log_incremental_append(spark, folder, target_dir=target)
    _same(got, expected)
    again = incremental.pond_log_incremental_append(spark, folder, target_dir=target)
    _same(again, expected)


def test_incremental_append_ignores_a_reexported_sheet(spark, sf001):
    expected = tables.ingest_sales_details(spark, sf001).select(*incremental.SALES_TARGET_COLUMNS)
    folder, chunks = _growing_folder(sf001, "sales_details", 2, by_row_no=True)
    target = tempfile.mkdtemp(prefix="append-")
    write_part(folder, "sales_details", 0, chunks[0])
    incremental.sales_incremental_append(spark, folder, target_dir=target)
    import pyarrow as pa

    write_part(folder, "sales_details", 1, pa.concat_tables(chunks))
    got = incremental.sales_incremental_append(spark, folder, target_dir=target)
    _same(got, expected)


def test_pond_state_merge_any_split_and_replay(spark, sf001):
    log = load(spark, sf001).pond_log
    expected = ponds.pond_status(log).select("customer", "farm", "pond", "latest_row_no", "latest_ts", "has_partial", "status")
    table = incremental.PondStateTable(tempfile.mkdtemp(prefix="upsert-"))
    parts = log.randomSplit([0.3, 0.3, 0.4], seed=7)
    for batch_id, part in enumerate(parts):
        table.merge(part, batch_id)
    table.merge(parts[1], 1)
    table.merge(parts[0], 3)
    _same(table.statuses(spark), expected)


def test_incremental_append_takes_files_in_any_order_and_replaced_sheets(spark, sf001):
    expected = tables.ingest_pond_log(spark, sf001).select(*incremental.POND_LOG_TARGET_COLUMNS)
    folder, chunks = _growing_folder(sf001, "pond_log", 2, by_row_no=True)
    target = tempfile.mkdtemp(prefix="append-")
    write_part(folder, "pond_log", 0, chunks[1])
    incremental.pond_log_incremental_append(spark, folder, target_dir=target)
    import pyarrow as pa

    write_part(folder, "pond_log", 0, pa.concat_tables(chunks))
    _same(incremental.pond_log_incremental_append(spark, folder, target_dir=target), expected)
