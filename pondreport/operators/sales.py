"""Sales-side operators: date bounds, the probiotic range filter, sums and item columns."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pondreport.functions import strip
from pondreport.operators.ordering import number_rows

DEFAULT_PREFIX = "PRO"
# Partition column of the ingested sales table: the first day of the month of ``ts``.
SALE_MONTH = "sale_month"
# Fixed report columns an item label must not collide with (compared ignoring case).
FIXED_COLUMNS = ["Customer Name", "Farm Name with Code", "Total"]


def is_probiotic(prefix: str = DEFAULT_PREFIX, item_no: str = "item_no") -> Column:
    """The item number, stripped and upper-cased, starts with the prefix."""
    return F.upper(strip(item_no)).startswith(prefix)


def date_bounds(sales: DataFrame) -> DataFrame:
    """One row: line count, dated-line count and the calendar dates of the smallest and largest ``ts``."""
    return sales.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("ts").alias("n_dated"),
        F.min("ts").cast("date").alias("data_start"),
        F.max("ts").cast("date").alias("data_end"),
    )


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class SalesBounds:
    """Summary of the sales sheet that the report needs before it can plan."""

    n_lines: int
    n_dated: int
    data_start: dt.date | None
    data_end: dt.date | None

    @classmethod
    def of(cls, sales: DataFrame) -> "SalesBounds":
        if SALE_MONTH in sales.columns:
            # Counts and months come from the table's folders; only the first and last month are read.
            months = sales.agg(F.count(F.lit(1)), F.count(SALE_MONTH), F.min(SALE_MONTH), F.max(SALE_MONTH)).first()
            edges = date_bounds(sales.where(F.col(SALE_MONTH).isin(*months[2:]))).first()
            return cls(*months[:2], edges["data_start"], edges["data_end"])
        row = date_bounds(sales).first()
        return cls(row["n_lines"], row["n_dated"], row["data_start"], row["data_end"])

    def resolve(self, start: dt.date | str | None = None, end: dt.date | str | None = None) -> tuple[dt.date, dt.date]:
        """Default each bound to the data's own bound and reject reversed or outside ranges."""
        if self.n_dated == 0:
            raise ValueError("no valid dates found in the sales date column")
        start_d = as_date(start) or self.data_start
        end_d = as_date(end) or self.data_end
        if start_d > end_d:
            raise ValueError(f"start date {start_d} is after end date {end_d}")
        for name, value in (("start", start_d), ("end", end_d)):
            if not self.data_start <= value <= self.data_end:
                raise ValueError(f"{name} date {value} lies outside the sales data range {self.data_start} to {self.data_end}")
        return start_d, end_d


def report_date_range(sales: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """The data's own date bounds and the resolved range, as one lazy row.

    Errors (no dated line, reversed range, a bound outside the data) are raised
    by ``raise_error`` when the row is computed, so the check runs on the
    cluster with the rest of the plan.
    """
    b = date_bounds(sales)
    start_c = F.coalesce(F.lit(as_date(start)).cast("date"), F.col("data_start"))
    end_c = F.coalesce(F.lit(as_date(end)).cast("date"), F.col("data_end"))
    check = (
        F.when(F.col("n_dated") == 0, F.raise_error(F.lit("no valid dates found in the sales date column")))
        .when(start_c > end_c, F.raise_error(F.concat(F.lit("start date "), start_c.cast("string"), F.lit(" is after end date "), end_c.cast("string"))))
        .when(
            (start_c < F.col("data_start")) | (end_c > F.col("data_end")) | (start_c > F.col("data_end")) | (end_c < F.col("data_start")),
            F.raise_error(F.lit("report range lies outside the sales data range")),
        )
    )
    return b.select(
        "data_start", "data_end",
        F.coalesce(check.cast("date"), start_c).alias("start_date"),
        F.coalesce(check.cast("date"), end_c).alias("end_date"),
    )


def range_filter(start: dt.date, end: dt.date, whole_end_day: bool = False) -> Column:
    """``start 00:00 <= ts <= end 00:00``; with ``whole_end_day`` the upper test is ``ts < end + 1 day``."""
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    if whole_end_day:
        hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
        return (F.col("ts") >= lo) & (F.col("ts") < hi)
    hi = F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz")
    return (F.col("ts") >= lo) & (F.col("ts") <= hi)


def filter_item_prefix(sales: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Sales lines whose stripped, upper-cased item number starts with ``prefix``."""
    return sales.where(is_probiotic(prefix))


def filter_date_range(sales: DataFrame, start: dt.date, end: dt.date, whole_end_day: bool = False) -> DataFrame:
    """Sales lines dated from ``start`` at midnight to ``end`` at midnight (or the whole end day).

    Of the ingested table, only the months of the range are read.
    """
    if SALE_MONTH in sales.columns:
        sales = sales.where(F.col(SALE_MONTH).between(start.replace(day=1), end.replace(day=1)))
    return sales.where(range_filter(start, end, whole_end_day))


def probiotic_sales_in_range(
    sales: DataFrame, start: dt.date, end: dt.date, prefix: str = DEFAULT_PREFIX, whole_end_day: bool = False
) -> DataFrame:
    """Probiotic lines dated inside the range; undated lines never qualify."""
    lines = filter_date_range(filter_item_prefix(sales, prefix), start, end, whole_end_day)
    return lines.select(
        "row_no", "ts", "item_no", "item_description", strip("item_description").alias("item"),
        "customer_code", "quantity_value",
    )


def code_item_sums(lines: DataFrame) -> DataFrame:
    """Per raw customer code and raw description: quantity, lines and first sheet row.

    This one pass over the in-range lines feeds both the report cells and the
    item column order.  Keys are compared exactly as text, so ' C1' and 'C1'
    are different groups and '' is a group.  Partial aggregation keeps a code
    that holds a large share of lines cheap.
    """
    return lines.groupBy("customer_code", "item_description").agg(
        F.sum("quantity_value").alias("quantity"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("row_no").alias("first_row_no"),
    )


def quantity_by_code_item(sums: DataFrame, trim_items: bool = False) -> DataFrame:
    """Summed quantity per raw customer code and item description, from :func:`code_item_sums`.

    With ``trim_items`` descriptions are stripped before grouping.
    """
    if not trim_items:
        return sums.select("customer_code", "item_description", "quantity", "n_lines")
    return sums.groupBy("customer_code", strip("item_description").alias("item_description")).agg(
        F.sum("quantity").alias("quantity"), F.sum("n_lines").cast("long").alias("n_lines")
    )


def safe_label(item: Column, item_pos: Column) -> Column:
    """The item as a column label, suffixed with ``_<item_pos>`` when blank or colliding."""
    collides = (item == "") | F.lower(item).isin(*[c.lower() for c in FIXED_COLUMNS])
    return F.when(collides, F.concat(item, F.lit("_"), item_pos.cast("string"))).otherwise(item)


def item_columns(sums: DataFrame) -> DataFrame:
    """Distinct stripped descriptions, numbered in order of their first sheet row.

    Built from :func:`code_item_sums`.  Descriptions are free text, so even their list is sorted and
    numbered in parts.
    """
    first = sums.groupBy(strip("item_description").alias("item")).agg(F.min("first_row_no").alias("first_row_no"))
    numbered = number_rows(first, ["first_row_no"], "item_pos").withColumn("item_pos", F.col("item_pos").cast("int"))
    return numbered.select("item_pos", "item", safe_label(F.col("item"), F.col("item_pos")).alias("label"), "first_row_no")
