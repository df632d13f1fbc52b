"""Lenient parsers for sheet text, written so that bad cells give null or 0 and never raise.

All of them are plain Spark expressions, so they run inside whole-stage code
generation and behave the same under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pondreport.functions.text import _col, strip

# Accepted observation and sale dates: yyyy-M-d or M/d/yyyy, each optionally
# followed by one space and H:mm:ss.
ISO_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:[0-5]\d:[0-5]\d)?\z"
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:[0-5]\d:[0-5]\d)?\z"
# Save times always carry the time of day.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:[0-5]\d:[0-5]\d\z"
US_DATETIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d:[0-5]\d\z"
# A decimal number: optional sign, digits, optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

QUANTITY_TYPE = T.DecimalType(28, 6)


US_TO_ISO = (r"^(\d{1,2})/(\d{1,2})/(\d{4})", "$3-$1-$2")


def _parse_two_formats(c: Column, iso_pattern: str, us_pattern: str) -> Column:
    """Check the exact shape with a regex, rewrite M/d/yyyy as yyyy-M-d, then cast.

    Spark's text-to-``timestamp_ntz`` cast accepts one- or two-digit fields and
    rejects impossible dates; ``try_cast`` turns a rejection into null.  The
    cast involves no time zone, so daylight-saving gaps cannot shift a value.
    """
    iso = F.when(c.rlike(iso_pattern), c).when(c.rlike(us_pattern), F.regexp_replace(c, *US_TO_ISO))
    return iso.try_cast(T.TimestampNTZType())


def parse_sheet_timestamp(c: Column | str) -> Column:
    """Parse a sheet date into ``timestamp_ntz``.

    The whole text must be ``yyyy-M-d`` or ``M/d/yyyy``, optionally followed by
    one space and ``H:mm:ss``.  Impossible dates and any other text give null.
    The result does not depend on the session time zone or on row order.
    """
    return _parse_two_formats(_col(c), ISO_DATE_PATTERN, US_DATE_PATTERN)


def parse_saved_at(c: Column | str) -> Column:
    """Parse a save time, which must be ``yyyy-M-d H:mm:ss`` or ``M/d/yyyy H:mm:ss``."""
    return _parse_two_formats(_col(c), ISO_DATETIME_PATTERN, US_DATETIME_PATTERN)


def _number_text(c: Column | str) -> Column:
    return F.replace(strip(c), F.lit(","), F.lit(""))


def decimal_of(text: Column, data_type: T.DataType | str) -> Column:
    """``text`` as a decimal, null when it is not one or does not fit.

    Exponents of four digits or more are cut to 999 first: the value is then 0 or too
    large either way, and a cast would write out all of its digits.
    """
    plain_zero = F.regexp_replace(text, r"^([+-]?[0.]+)[eE].*", "$1")  # a zero needs no exponent
    bounded = F.regexp_replace(F.regexp_replace(plain_zero, r"[eE]-0*[1-9]\d{3,}\z", "e-999"), r"[eE]\+?0*[1-9]\d{3,}\z", "e999")
    readable = F.when(text.contains("e") | text.contains("E"), bounded).otherwise(text)
    return F.when(text.rlike(DECIMAL_PATTERN), readable.try_cast(data_type))


def is_readable_quantity(c: Column | str) -> Column:
    """True when the quantity text reads as a decimal that fits ``decimal(28,6)``."""
    s = _number_text(c)
    return decimal_of(s, QUANTITY_TYPE).isNotNull()


def parse_quantity(c: Column | str) -> Column:
    """Sales quantity as ``decimal(28,6)``, rounded half up, with 0 for anything unreadable.

    White space around the text and thousands separators are removed first.
    Infinity, NaN, units such as ``12 kg`` and values with more than 22 integer
    digits all give 0.  Decimal arithmetic keeps sums independent of partitioning.
    """
    s = _number_text(c)
    return F.coalesce(decimal_of(s, QUANTITY_TYPE), F.lit(0).cast(QUANTITY_TYPE))


def read_decimal(c: Column | str, data_type: str = "decimal(38,9)") -> Column:
    """A stripped, comma-free decimal number, or null when the text is not one."""
    s = _number_text(c)
    return decimal_of(s, data_type)


def normalize_key(c: Column | str, data_type: T.DataType) -> Column:
    """Key cell of the customer list as text.

    Null or NaN gives '', a whole float such as 1804.0 gives '1804', and any
    other value gives its text unchanged (no trimming; the text '12.0' stays).
    """
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        whole = F.when(col % 1 == 0, col.try_cast("decimal(38,0)").cast("string"))
        text = F.coalesce(whole, col.cast("string"))
        return F.when(col.isNull() | F.isnan(col), F.lit("")).otherwise(text)
    if isinstance(data_type, T.DecimalType):
        whole = F.when(col % 1 == 0, col.cast(T.DecimalType(38, 0)).cast("string"))
        return F.coalesce(whole, col.cast("string"), F.lit(""))
    return F.coalesce(col.cast("string"), F.lit(""))
