"""Incremental loads of the growing sheets and the keyed pond-state merge.

A load reads the current export of a sheet and adds the rows whose ``row_no`` the target
does not hold yet, whatever file they are in and in whatever order; a sheet saved again
under the same name is picked up as well.  Each run writes one batch folder.  The commit
marker of the folder is the record of progress, so a stop at any point and a restart load
every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pondreport.operators import cleaning, ponds, quality
from pondreport.session import fresh_run_dir
from pondreport.sources.files import is_committed
from pondreport.sources.sheets import read_sheet, sheet_path
from pondreport.streaming.batch_table import BatchTable, ChangeTable, one_per_key
from pondreport.streaming.jobs import run_available, stream_sheet

POND_LOG_TARGET_COLUMNS = ["row_no", "customer", "farm", "pond", "date", "ts", "harvest_type", "harvest_type_2"]
SALES_TARGET_COLUMNS = ["row_no", "ts", "item_no", "item_description", "customer_code", "quantity_value"]


class IncrementalLoad:
    """Target table and quarantine of one incremental load under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.data = BatchTable(f"{self.root}/data")
        self.quarantine = BatchTable(f"{self.root}/quarantine")

    def load(self, raw: DataFrame, conform, quarantine=None) -> None:
        """Add the rows of ``raw`` that are not loaded yet as the next batch."""
        spark, batch_id = raw.sparkSession, 0
        while is_committed(spark, self.data.folder(batch_id)):
            batch_id += 1
        new = one_per_key(raw, ["row_no"])
        if batch_id:
            loaded = self.data.read(spark).where(F.col("batch_id") < batch_id).select("row_no")
            new = new.join(loaded, "row_no", "left_anti")
        self.data.write(conform(new), batch_id, replace=True)
        for done in range(batch_id + 1) if quarantine else ():
            if not is_committed(spark, self.quarantine.folder(done)):
                self.quarantine.write(quarantine(spark.read.parquet(self.data.folder(done))), done, replace=True)

    def table(self, spark: SparkSession) -> DataFrame:
        return self.data.read(spark).drop("batch_id")


def pond_log_incremental_append(spark: SparkSession, data_dir: str, target_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Load newly saved log rows, conformed and visible, into ``<target_dir>/data`` exactly once."""
    target = IncrementalLoad(target_dir or fresh_run_dir(spark, "pond_log_incremental_append"))
    target.load(read_sheet(spark, sheet_path(data_dir, "pond_log", fmt), fmt), cleaning.conform_pond_log)
    return target.table(spark).select(*POND_LOG_TARGET_COLUMNS)


def sales_incremental_append(spark: SparkSession, data_dir: str, target_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Load newly entered sales lines into ``<target_dir>/data`` exactly once; unreadable
    lines are also written to ``<target_dir>/quarantine``.  Back-entered lines
    with old dates load like any other."""
    target = IncrementalLoad(target_dir or fresh_run_dir(spark, "sales_incremental_append"))
    target.load(read_sheet(spark, sheet_path(data_dir, "sales", fmt), fmt), cleaning.conform_sales, quality.sales_quarantine)
    return target.table(spark).select(*SALES_TARGET_COLUMNS)


class PondStateTable:
    """A pond state table keyed by pond, kept current by merging batches of new log rows.

    Each merge writes, as its own batch folder, the new state of every pond
    the batch touches: the stored state merged with the batch's partial
    state by max and logical or.  Merging the same batch again yields the
    same rows, so a replay changes nothing.
    """

    def __init__(self, root: str):
        self.states = ChangeTable(f"{root.rstrip('/')}/changes", ponds.POND_KEY)

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame | None:
        return self.states.current(spark, before_batch)

    def merge(self, log_rows: DataFrame, batch_id: int) -> None:
        """Merge conformed visible log rows as batch ``batch_id``."""
        spark = log_rows.sparkSession
        if is_committed(spark, self.states.changes.folder(batch_id)):
            return
        incoming = ponds.pond_state_partials(log_rows)
        stored = self.current(spark, batch_id)
        if stored is None:
            merged = incoming
        else:
            touched = stored.join(incoming.select(*ponds.POND_KEY), ponds.POND_KEY, "left_semi")
            merged = ponds.merge_pond_states(touched, incoming)
        self.states.write(merged, batch_id)

    STATUS_SCHEMA = "customer string, farm string, pond string, latest_row_no bigint, latest_ts timestamp_ntz, has_partial boolean, status string"

    def statuses(self, spark: SparkSession) -> DataFrame:
        state = self.current(spark)
        if state is None:
            return spark.createDataFrame([], self.STATUS_SCHEMA)
        return ponds.status_from_state(state).select(*ponds.POND_KEY, "latest_row_no", "latest_ts", "has_partial", "status")


def pond_state_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a pond state table current by merging each micro-batch of new log rows into it.

    The log is read as a file stream; every batch is merged by pond key into
    the state table under ``state_dir``.  Only new files are read: a sheet saved
    again under the same name needs a new ``state_dir``.
    """
    root = (state_dir or fresh_run_dir(spark, "pond_state_upsert")).rstrip("/")
    table = PondStateTable(root)
    raw = stream_sheet(spark, sheet_path(data_dir, "pond_log", fmt), fmt, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.merge(cleaning.conform_pond_log(df), batch_id)

    run_available(raw.writeStream.foreachBatch(batch), f"{root}/checkpoint")
    return table.statuses(spark)
