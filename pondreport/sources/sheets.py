"""Scans of the sheet exports.

The sheets are read by header, never by position: the scan renames every
header to snake_case once, so ``Farm Name with Code`` and
``farm_name_with_code`` both arrive as ``farm_name_with_code``.  Each table
carries ``row_no``, the row's position in its sheet; order-dependent rules
(first customer-list row, item column order, tie breaks) use it, because a
DataFrame has no row order of its own.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The pond log layout: the 29 columns of the entry sheet, in sheet order.
POND_LOG_COLUMNS = [
    "timestamp", "customer", "farm", "zone", "area", "pond", "date", "species_culture", "cycle_type",
    "doc", "density", "feed_per_day", "abw", "expect_harvest_kg", "survival_qty", "issues",
    "water_color", "grade", "remark", "technician", "harvest_date", "harvest_type", "harvest_kg",
    "harvest_abw", "harvest_date_2", "harvest_type_2", "harvest_kg_2", "harvest_abw_2", "deleted",
]
# The sales sheet layout, in sheet order.
SALES_COLUMNS = [
    "date", "item_no", "item_description", "customer_code", "customer_name", "quantity", "sales_amt", "settle",
]
# Customer-list columns the report cannot run without.
CUSTOMER_REQUIRED_COLUMNS = ["customer_name", "farm_name_with_code", "zone"]
# Where a farm's customer code may be kept, in order of preference.
CUSTOMER_CODE_CANDIDATES = ["customer_code", "customer_id", "customer_code_with_code", "code", "cust_code"]

# Pond-log headers whose snake_case form differs from the layout name.
POND_LOG_ALIASES = {"farm_name_with_code": "farm", "pond_number": "pond"}

SHEET_FILES = {
    "pond_log": "pond_log",
    "sales": "sales_details",
    "customers": "customer_list",
    "customer_changes": "customer_changes",
    "cycle_log": "cycle_log",
    "cycle_sales": "cycle_sales",
}


# Every cell stays text; quotes inside quotes are doubled; remarks hold line breaks.
READER_OPTIONS = {"csv": {"header": "true", "inferSchema": "false", "escape": '"', "multiLine": "true"}}


def snake_case(header: str) -> str:
    """``Item No.`` -> ``item_no``; ``Expect Harvest (KG)`` -> ``expect_harvest_kg``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def sheet_path(data_dir: str, sheet: str, fmt: str = "parquet") -> str:
    """Path of one sheet export (a key of ``SHEET_FILES``) in a data folder."""
    return f"{data_dir.rstrip('/')}/{SHEET_FILES[sheet]}.{fmt}"


def read_sheet(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read one sheet export by header and rename its columns to snake_case.

    CSV is read with a header, without schema inference (every cell stays
    text) and with doubled-quote escaping; JSON and Parquet keep their types.
    Cells may hold line breaks, so each CSV file is read by one task; pass
    ``multiLine="false"`` to split large files that have none.
    When the export has no ``row_no``, one is derived from the file order and
    the row index inside each Parquet file, or from the scan order otherwise.
    """
    reader = spark.read.format(fmt).options(**READER_OPTIONS.get(fmt, {}))
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(path)
    renames = {c: snake_case(c) for c in df.columns if snake_case(c) != c}
    if renames:
        df = df.withColumnsRenamed(renames)
    if "row_no" not in df.columns:
        df = _with_row_no(df, fmt)
    return df


def _with_row_no(df: DataFrame, fmt: str) -> DataFrame:
    """Number the rows in the order of the export: by file path, then by place in the file.

    Parquet gives each row's index in its file.  Other formats are read in splits, in which
    the scan's row ids ascend.
    """
    block = F.lit(0) if fmt == "parquet" else F.col("_metadata.file_block_start")
    within = F.col("_metadata.row_index") if fmt == "parquet" else F.monotonically_increasing_id()
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), block.cast("long").alias("_block"), within.alias("_within"))
    return number_splits(placed, ["_file", "_block"])


def number_splits(placed: DataFrame, keys: list[str], start: int = 0) -> DataFrame:
    """Add ``row_no``, counted from ``start`` + 1 over splits in the order of ``keys`` and, inside
    a split, in the order of ``_within``; drops these columns.

    Counting the rows of each split and adding up the counts before it gives unique numbers;
    only one row per split is ever sorted and sent to all tasks, and the rows stay where they are read.
    """
    splits = placed.groupBy(*keys).agg(F.min("_within").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(*keys, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1 + start).alias("_offset"))
    numbered = placed.join(F.broadcast(splits), keys).withColumn("row_no", F.col("_within") + F.col("_offset"))
    return numbered.drop(*keys, "_within", "_offset")
