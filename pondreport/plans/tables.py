"""Ingest jobs: conform each sheet and write it, with its quarantine, as a table.

Jobs read the tables that the three ingest jobs wrote to one folder if they get that folder and
``fmt="ingested"``.  Large exports are then parsed once, and reports read only the months they cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pondreport.operators import quality
from pondreport.operators.sales import SALE_MONTH
from pondreport.plans.inputs import load
from pondreport.session import fresh_run_dir


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Nothing existing is replaced: the write fails if ``path`` is taken.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _target(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return (output_dir or fresh_run_dir(spark, job)).rstrip("/")


def ingest_pond_log(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Visible log rows in the conformed layout with ``ts``, written as ``<output_dir>/pond_log``."""
    log = load(spark, data_dir, fmt).pond_log
    return write_table(log, f"{_target(spark, output_dir, 'ingest_pond_log')}/pond_log")


def ingest_sales_details(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Every sales line typed, written as ``<output_dir>/sales`` in a folder for each month; unreadable
    lines also go to ``<output_dir>/sales_quarantine`` while staying in the sales table."""
    sales = load(spark, data_dir, fmt).sales.withColumn(SALE_MONTH, F.trunc("ts", "month"))
    target = _target(spark, output_dir, "ingest_sales_details")
    # Lines of a month go to few files; a month with very many lines is split.
    writer = sales.hint("rebalance", SALE_MONTH).write.mode("errorifexists")
    # Without lines there is no folder that would keep the columns.
    (writer if sales.isEmpty() else writer.partitionBy(SALE_MONTH)).parquet(f"{target}/sales")
    written = spark.read.parquet(f"{target}/sales").drop(SALE_MONTH)
    write_table(quality.sales_quarantine(written), f"{target}/sales_quarantine")
    return written


def ingest_customer_list(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The normalised customer list with resolved codes, written as ``<output_dir>/customers``."""
    customers = load(spark, data_dir, fmt).customers
    return write_table(customers, f"{_target(spark, output_dir, 'ingest_customer_list')}/customers")


def log_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Visible log rows that cannot be dated records, written as ``<output_dir>/log_quarantine``."""
    rows = quality.log_quarantine(load(spark, data_dir, fmt).pond_log)
    return write_table(rows, f"{_target(spark, output_dir, 'log_quarantine')}/log_quarantine")


def sales_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Sales lines with an unreadable date or quantity, written as ``<output_dir>/sales_quarantine``."""
    rows = quality.sales_quarantine(load(spark, data_dir, fmt).sales)
    return write_table(rows, f"{_target(spark, output_dir, 'sales_quarantine')}/sales_quarantine")
