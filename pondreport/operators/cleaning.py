"""Conforming the raw sheets: padding, projection, text cells, visibility and typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.functions import (
    normalize_key,
    null_to_blank,
    parse_quantity,
    parse_sheet_timestamp,
    strip,
    text_cell,
)
from pondreport.sources.sheets import (
    CUSTOMER_CODE_CANDIDATES,
    CUSTOMER_REQUIRED_COLUMNS,
    POND_LOG_ALIASES,
    POND_LOG_COLUMNS,
    SALES_COLUMNS,
)

# Values of the Deleted cell that remove a row (after strip and lower-casing).
DELETED_FLAGS = ["yes", "true", "1"]
# Harvest Status that hides a row (after strip and upper-casing).
HIDDEN_STATUS = "H"


def pad_missing_columns(df: DataFrame, expected: list[str]) -> DataFrame:
    """Add each expected column that the input lacks, as ''."""
    missing = [c for c in expected if c not in df.columns]
    return df.withColumns({c: F.lit("") for c in missing}) if missing else df


def stringify_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast cells to text; null and the exact text 'nan' become ''."""
    return df.withColumns({c: text_cell(c) for c in columns})


def drop_soft_deleted(df: DataFrame, column: str = "deleted") -> DataFrame:
    """Drop rows whose stripped, lower-cased Deleted cell is yes, true or 1."""
    return df.where(~F.lower(strip(null_to_blank(column))).isin(*DELETED_FLAGS))


def drop_hidden_harvests(df: DataFrame, column: str = "harvest_status") -> DataFrame:
    """Drop rows whose stripped, upper-cased Harvest Status is H."""
    return df.where(F.upper(strip(null_to_blank(column))) != F.lit(HIDDEN_STATUS))


def drop_undated(df: DataFrame, column: str = "ts") -> DataFrame:
    """Rows whose date parsed; only these can be a pond's latest record."""
    return df.where(F.col(column).isNotNull())


def conform_pond_log(raw: DataFrame, visible_only: bool = True) -> DataFrame:
    """The pond log in its layout, with text cells cleaned and ``ts`` parsed from ``date``.

    Columns absent from the export are added as ''; columns outside the layout
    are dropped.  With ``visible_only`` (the default) soft-deleted and hidden
    rows are removed; this happens before any latest-record choice, so hiding
    a pond's newest row revives the previous one.  Repeated rows stay.
    """
    aliases = {a: b for a, b in POND_LOG_ALIASES.items() if a in raw.columns and b not in raw.columns}
    df = raw.withColumnsRenamed(aliases) if aliases else raw
    layout = POND_LOG_COLUMNS + ["harvest_status"]
    df = pad_missing_columns(df, layout)
    df = df.select(F.col("row_no").cast("long").alias("row_no"), *[text_cell(c).alias(c) for c in layout])
    if visible_only:
        df = drop_hidden_harvests(drop_soft_deleted(df))
    return df.withColumn("ts", parse_sheet_timestamp("date"))


def conform_sales(raw: DataFrame) -> DataFrame:
    """Every sales line, with text nulls as '', extra columns kept, and typed quantity and date.

    ``quantity_value`` is ``decimal(28,6)`` with 0 for unreadable text; ``ts``
    is null when the date does not parse.  Repeated lines stay.
    """
    df = pad_missing_columns(raw, SALES_COLUMNS)
    extras = [c for c in raw.columns if c not in SALES_COLUMNS and c != "row_no"]
    cells = [null_to_blank(c).alias(c) for c in SALES_COLUMNS + extras]
    df = df.select(F.col("row_no").cast("long").alias("row_no"), *cells)
    return df.withColumns({"quantity_value": parse_quantity("quantity"), "ts": parse_sheet_timestamp("date")})


def missing_customer_columns(raw: DataFrame) -> list[str]:
    """Required customer-list columns that the export lacks, in layout order."""
    return [c for c in CUSTOMER_REQUIRED_COLUMNS if c not in raw.columns]


def require_customer_columns(raw: DataFrame) -> None:
    missing = missing_customer_columns(raw)
    if missing:
        raise ValueError(f"customer list is missing required column(s): {', '.join(missing)}")


def resolve_customer_code(df: DataFrame, candidates: list[str] = CUSTOMER_CODE_CANDIDATES) -> DataFrame:
    """Add ``customer_code`` and ``code_source``: the first candidate column present
    whose stripped value is neither '' nor 'nan' (any case), stripped; else ''."""
    present = [c for c in candidates if c in df.columns]
    picks = [(F.when(~F.lower(strip(F.col(c))).isin("", "nan"), F.struct(strip(F.col(c)).alias("v"), F.lit(c).alias("s")))) for c in present]
    choice = F.coalesce(*picks, F.struct(F.lit("").alias("v"), F.lit("").alias("s")))
    return df.withColumn("_code", choice).withColumns(
        {"customer_code": F.col("_code.v"), "code_source": F.col("_code.s")}
    ).drop("_code")


def conform_customer_list(raw: DataFrame, candidates: list[str] = CUSTOMER_CODE_CANDIDATES) -> DataFrame:
    """Customer list with key cells normalised to text and each row's customer code resolved.

    Fails naming every missing required column.  Key cells: null or NaN gives
    '', a whole float gives its integer text, anything else its text unchanged.
    """
    require_customer_columns(raw)
    types = {f.name: f.dataType for f in raw.schema.fields}
    keys = {"customer_name": "customer", "farm_name_with_code": "farm", "zone": "zone"}
    codes = [c for c in candidates if c in raw.columns]
    df = raw.select(
        F.col("row_no").cast("long").alias("row_no"),
        *[normalize_key(src, types[src]).alias(dst) for src, dst in keys.items()],
        *[normalize_key(c, types[c]).alias(f"_cand_{c}") for c in codes],
    )
    df = resolve_customer_code(df, [f"_cand_{c}" for c in codes])
    df = df.withColumn("code_source", F.regexp_replace("code_source", "^_cand_", ""))
    return df.select("row_no", "customer", "farm", "zone", "customer_code", "code_source")


def conform_customer_changes(raw: DataFrame) -> DataFrame:
    """Entries of the customer list's history with text nulls as '', and ``ts`` parsed from ``valid_from``."""
    cells = {"customer": "customer_name", "farm": "farm_name_with_code", "zone": "zone", "customer_code": "customer_code", "valid_from": "valid_from"}
    df = raw.select(F.col("row_no").cast("long").alias("row_no"), *[null_to_blank(c).alias(name) for name, c in cells.items()])
    return df.withColumn("ts", parse_sheet_timestamp("valid_from"))


__all__ = [
    "DELETED_FLAGS",
    "HIDDEN_STATUS",
    "conform_customer_changes",
    "conform_customer_list",
    "conform_pond_log",
    "conform_sales",
    "drop_hidden_harvests",
    "drop_soft_deleted",
    "drop_undated",
    "missing_customer_columns",
    "pad_missing_columns",
    "require_customer_columns",
    "resolve_customer_code",
    "stringify_cells",
]
