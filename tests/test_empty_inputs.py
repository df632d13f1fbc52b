"""Every batch job runs on sheets without log rows or sales lines and gives a result, not an error."""

from __future__ import annotations

import pytest

from pondreport import cli
from tests.fixtures import Sheets

BATCH_JOBS = sorted(n for n in cli.available_jobs() if not any(k in n for k in ("stream", "incremental", "upsert")))


@pytest.fixture(scope="module")
def empty_sheets() -> str:
    sheets = Sheets()
    sheets.log, sheets.sales = [], []
    return sheets.write()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_runs_on_empty_sheets(spark, empty_sheets, name):
    result = cli.available_jobs()[name](spark, empty_sheets)
    assert result.count() >= 0
