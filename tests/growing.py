"""Helpers that split a sheet export into several files, as a growing sheet would arrive."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq


def split_sheet(source: str, folder: str, parts: int, by_row_no: bool = False) -> list:
    """Cut ``source`` into ``parts`` tables (in file order, or by ``row_no`` when asked)."""
    table = pq.read_table(source)
    if by_row_no:
        table = table.sort_by("row_no")
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def write_part(folder: str, name: str, index: int, table) -> None:
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet", f"part-{index:04d}.parquet"))


def copy_sheet(source_dir: str, folder: str, name: str) -> None:
    # Only the content: a copy of a read-only sheet can be replaced by the next save.
    shutil.copyfile(os.path.join(source_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
