"""Text helpers that keep spreadsheet semantics inside JVM expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true.  Sheet users strip
# cells with Python semantics, which removes far more than the ASCII space that
# Spark's trim() handles, so the set is derived from that rule.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like ``str.strip()``.

    Trimming looks up each outer character in the whole set, so cells that begin and end with a
    visible ASCII character, as nearly all do, skip it.
    """
    text = _col(c).cast("string")
    visible = [text.substr(at, 1).between("!", "~") for at in (1, -1)]
    return F.when(visible[0] & visible[1], text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def null_to_blank(c: Column | str) -> Column:
    """Null text becomes ''; a blank cell is an ordinary value in the sheets."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def text_cell(c: Column | str) -> Column:
    """Text of a log cell: null or the exact text 'nan' becomes '', all else is kept."""
    s = _col(c).cast("string")
    return F.coalesce(F.nullif(s, F.lit("nan")), F.lit(""))


def cells_digest(columns: list[str]) -> Column:
    """SHA-256 of the cells' text, by which rows can be compared without moving them.

    Each cell counts with its length and null has a mark of its own, so only equal cells give equal digests.
    """
    cells = [F.col(c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in cells]
    return F.unhex(F.sha2(F.concat(F.lit(""), *marked), 256))


def is_blank_or_nan(c: Column | str) -> Column:
    """True when the stripped cell is '' or 'nan' in any case (never null)."""
    return F.coalesce(F.lower(strip(c)).isin("", "nan"), F.lit(True))
