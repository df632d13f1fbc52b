"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os
import tempfile

from pondreport import cli
from tests.fixtures import Sheets


def test_parameters_are_parsed():
    assert cli._parameters(["start=2024-01-01", "zones=North,South"]) == {"start": "2024-01-01", "zones": ["North", "South"]}


def test_runner_writes_the_report(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    cli.main(["zone_sales_report", Sheets().write(), out, "--param", "start=2024-01-01", "--param", "end=2024-01-31"])
    assert spark.read.parquet(out).count() == 12
