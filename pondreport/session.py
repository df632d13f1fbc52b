"""Session settings the jobs rely on, and the shared work folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any size: adaptive execution re-plans joins
# and partition counts at run time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints of intermediates are removed once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state kept off-heap in RocksDB, with changelog checkpoints,
    # so large per-pond or per-(day, item, code) state does not live on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pondreport", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because state, checkpoints and
    intermediate tables have to survive the loss of any executor.  Only in
    local mode, when nothing is set, a fresh scratch folder is created and
    registered as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pondreport jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pondreport-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` can run, using :func:`checkpoint_root`."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for this package's tables."""
    return "/".join([checkpoint_root(spark), "pondreport", *parts])


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one run of a job (state, sinks, exports)."""
    return work_dir(spark, name, uuid.uuid4().hex)


def store(df):
    """Write ``df`` as Parquet to a new folder under the shared checkpoint root and continue from there.

    For intermediates as long as a sheet, which take several times less room so than by :func:`materialize`.
    """
    path = fresh_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small, dimension-sized intermediates (running farms, per-code
    sums, report rows) that several outputs of one run read: they are then
    computed once, and a lost executor cannot force the upstream scans of
    the fact tables to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
