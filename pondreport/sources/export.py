"""Writers for the report files: the single sectioned CSV and per-zone CSV tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pondreport.sources.files import _fs

# CSV options that reproduce minimal quoting with doubled quotes and keep cells as they are.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_text_file(lines: DataFrame, folder: str, file_name: str, order: list[str] | None = None) -> str:
    """Write ``line`` values, sorted by ``order`` (default ``line_no``), as one text file ``folder/file_name``.

    One task sorts and writes the lines, because the result is a single
    download; the part file is then renamed in place.
    Only the staging folder made by this call is removed.
    """
    spark = lines.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    lines.repartition(1).sortWithinPartitions(*(order or ["line_no"])).select("line").write.option("lineSep", "\n").text(staging)
    fs, staging_path = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if fs.exists(target):
        raise FileExistsError(f"{folder}/{file_name} already exists")
    fs.rename(parts[0], target)
    fs.delete(staging_path, True)
    return f"{folder.rstrip('/')}/{file_name}"


def write_zone_csv(wide: DataFrame, path: str) -> None:
    """Each zone's table as its own CSV with a header and no index, in folders split by zone.

    Files follow each other in the order of customer and farm; a large zone has several.
    """
    order = ["zone", "Customer Name", "Farm Name with Code"]
    ordered = wide.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = ordered.write.partitionBy("zone").mode("errorifexists")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
