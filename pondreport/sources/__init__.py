"""Readers for the three sheet exports and writers for the report files."""

from pondreport.sources.sheets import (
    CUSTOMER_CODE_CANDIDATES,
    CUSTOMER_REQUIRED_COLUMNS,
    POND_LOG_ALIASES,
    POND_LOG_COLUMNS,
    SALES_COLUMNS,
    read_sheet,
    sheet_path,
    snake_case,
)

__all__ = [
    "CUSTOMER_CODE_CANDIDATES",
    "CUSTOMER_REQUIRED_COLUMNS",
    "POND_LOG_ALIASES",
    "POND_LOG_COLUMNS",
    "SALES_COLUMNS",
    "read_sheet",
    "sheet_path",
    "snake_case",
]
