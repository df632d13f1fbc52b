"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``<job>.sql`` file is a query body over the CTEs of
``conformed_inputs.sql``; together they read the sheet tables registered as
views named ``pond_log``, ``sales_details`` and ``customer_list``.  The
tests run both the Spark job and this SQL and compare the results.
"""

from __future__ import annotations

from importlib import resources

from pondreport.functions.text import WHITESPACE

PRELUDE = "conformed_inputs.sql"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_queries() -> dict[str, str]:
    """Job name -> complete DuckDB query text."""
    ws = _sql_literal(WHITESPACE)
    prelude = _read(PRELUDE)
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and entry.name != PRELUDE:
            body = entry.read_text(encoding="utf-8")
            out[entry.name[: -len(".sql")]] = (prelude + "\n" + body).replace("__WS__", ws)
    return out
