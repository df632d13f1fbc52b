"""Column expressions shared by the operators (text, parsing, harvest rules)."""

from pondreport.functions.harvest import (
    FULL_STATUS,
    PARTIAL_STATUS,
    RUNNING_STATUS,
    classify_status,
    effective_harvest_type,
    mentions_partial,
)
from pondreport.functions.parse import (
    normalize_key,
    parse_saved_at,
    parse_sheet_timestamp,
    parse_quantity,
    read_decimal,
    is_readable_quantity,
)
from pondreport.functions.text import WHITESPACE, cells_digest, is_blank_or_nan, null_to_blank, strip, text_cell

__all__ = [
    "FULL_STATUS",
    "PARTIAL_STATUS",
    "RUNNING_STATUS",
    "WHITESPACE",
    "cells_digest",
    "classify_status",
    "effective_harvest_type",
    "is_blank_or_nan",
    "is_readable_quantity",
    "mentions_partial",
    "normalize_key",
    "null_to_blank",
    "parse_quantity",
    "parse_saved_at",
    "parse_sheet_timestamp",
    "read_decimal",
    "strip",
    "text_cell",
]
