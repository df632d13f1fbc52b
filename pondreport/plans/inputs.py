"""Loading and conforming the three sheet exports of a data folder."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pondreport.operators import cleaning, cycles, dimension, ponds
from pondreport.sources.sheets import read_sheet, sheet_path


@dataclass
class SheetInputs:
    """Raw and conformed views of the pond log, the sales sheet and the customer list, and of the
    sheets of the pilot range (``cycle_log``, ``cycle_sales``) and the customer list's history.

    Every attribute is a lazy DataFrame; nothing is read until an action runs.
    ``fmt`` is one format for all sheets, or one per sheet (``pond_log``, ``sales``, ``customers``).
    With ``fmt="ingested"`` the folder holds the tables of the ingest jobs instead of exports.
    """

    spark: SparkSession
    data_dir: str
    fmt: str | dict[str, str] = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def ingested(self) -> bool:
        return self.fmt == "ingested"

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}")

    def _read(self, sheet: str) -> DataFrame:
        if self.ingested:
            raise ValueError(f"this job needs the export of {sheet}, not ingested tables")
        fmt = self._format(sheet)
        return read_sheet(self.spark, sheet_path(self.data_dir, sheet, fmt), fmt, **self.options)

    def _format(self, sheet: str) -> str:
        return self.fmt if isinstance(self.fmt, str) else self.fmt[sheet]

    @cached_property
    def raw_pond_log(self) -> DataFrame:
        return self._read("pond_log")

    @cached_property
    def raw_sales(self) -> DataFrame:
        return self._read("sales")

    @cached_property
    def raw_customers(self) -> DataFrame:
        """The customer list; CSV writes the ids of its numeric column as 1804.0, which are whole numbers."""
        raw = self._read("customers")
        if self._format("customers") == "csv" and "customer_id" in raw.columns:
            raw = raw.withColumn("customer_id", F.regexp_replace("customer_id", r"^(-?\d+)\.0\z", "$1"))
        return raw

    @cached_property
    def pond_log(self) -> DataFrame:
        """Visible log rows in the layout, with ``ts``."""
        return self._table("pond_log") if self.ingested else cleaning.conform_pond_log(self.raw_pond_log)

    @cached_property
    def sales(self) -> DataFrame:
        return self._table("sales") if self.ingested else cleaning.conform_sales(self.raw_sales)

    @cached_property
    def customers(self) -> DataFrame:
        return self._table("customers") if self.ingested else cleaning.conform_customer_list(self.raw_customers)

    @cached_property
    def customer_changes(self) -> DataFrame:
        """Entries of the customer list's history, with ``ts``, the day from which they hold."""
        return cleaning.conform_customer_changes(self._read("customer_changes"))

    @cached_property
    def cycle_log(self) -> DataFrame:
        """Visible rows of the pilot team's log, each repeated row once, with ``ts``."""
        return cleaning.conform_pond_log(cycles.without_repeats(self._read("cycle_log")))

    @cached_property
    def cycle_log_rows(self) -> DataFrame:
        """As ``cycle_log``, but repeated rows stay."""
        return cleaning.conform_pond_log(self._read("cycle_log"))

    @cached_property
    def cycle_sales(self) -> DataFrame:
        return cleaning.conform_sales(self._read("cycle_sales"))

    @cached_property
    def dimension(self) -> DataFrame:
        return dimension.farm_dimension(self.customers)

    @cached_property
    def pond_status(self) -> DataFrame:
        return ponds.pond_status(self.pond_log)

    @cached_property
    def farm_summary(self) -> DataFrame:
        return ponds.farm_pond_summary(self.pond_status)

    @cached_property
    def running(self) -> DataFrame:
        return dimension.running_farms_enriched(self.farm_summary, self.dimension)


def load(spark: SparkSession, data_dir: str, fmt: str | dict[str, str] = "parquet", **options: str) -> SheetInputs:
    return SheetInputs(spark, data_dir, fmt, dict(options))
