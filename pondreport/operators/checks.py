"""Conditions that stop the report, in the order the report meets them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.operators import cleaning
from pondreport.operators.sales import DEFAULT_PREFIX, as_date, is_probiotic


def raise_for_missing_customer_columns(raw_customers: DataFrame) -> None:
    cleaning.require_customer_columns(raw_customers)


def input_checks(
    raw_customers: DataFrame,
    sales: DataFrame,
    farm_summary: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Five rows (check_pos, check, observed, passed), evaluated lazily in one plan.

    1 customer_columns: required customer-list columns that are absent;
    2 sales_rows: sales lines; 3 sales_dates: lines with a valid date;
    4 running_farms: farms with a pond not fully harvested (from the log alone);
    5 matching_sales: probiotic lines with start <= ts <= end at midnight,
    where the bounds default to the data's own dates.  Every check is
    evaluated even after an earlier one fails.
    """
    n_missing = len(cleaning.missing_customer_columns(raw_customers))
    lo_default = sales.select(F.min("ts").cast("date")).scalar()
    hi_default = sales.select(F.max("ts").cast("date")).scalar()
    lo = F.lit(as_date(start)).cast("date") if start is not None else lo_default
    hi = F.lit(as_date(end)).cast("date") if end is not None else hi_default
    in_range = (F.col("ts") >= lo.cast("timestamp_ntz")) & (F.col("ts") <= hi.cast("timestamp_ntz"))
    n_running = farm_summary.select(F.count_if("is_running")).scalar()
    counts = sales.agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count("ts").alias("sales_dates"),
        F.count_if(is_probiotic(prefix) & F.coalesce(in_range, F.lit(False))).alias("matching_sales"),
    )

    def row(pos: int, name: str, observed, passed):
        return F.struct(F.lit(pos).alias("check_pos"), F.lit(name).alias("check"), observed.cast("long").alias("observed"), passed.alias("passed"))

    stacked = counts.select(
        F.explode(
            F.array(
                row(1, "customer_columns", F.lit(n_missing), F.lit(n_missing == 0)),
                row(2, "sales_rows", F.col("sales_rows"), F.col("sales_rows") > 0),
                row(3, "sales_dates", F.col("sales_dates"), F.col("sales_dates") > 0),
                row(4, "running_farms", n_running, n_running > 0),
                row(5, "matching_sales", F.col("matching_sales"), F.col("matching_sales") > 0),
            )
        ).alias("c")
    )
    return stacked.select(F.col("c.check_pos").cast("int").alias("check_pos"), "c.check", "c.observed", "c.passed")
