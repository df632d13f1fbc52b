"""Small file-system helpers over Hadoop's FileSystem, so paths work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []
