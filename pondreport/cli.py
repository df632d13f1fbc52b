"""Run one pondreport job from the command line and write its result.

    python -m pondreport.cli JOB DATA_DIR OUTPUT [--format parquet|csv|json] [--param key=value ...]

``DATA_DIR`` holds the sheet exports; the result DataFrame is written to
``OUTPUT`` (which must not exist yet).  Parameters such as
``start=2024-01-01`` or ``zones=North,South`` are passed to the job.
"""

from __future__ import annotations

import argparse
import inspect

from pondreport.plans import log_views, models, report, sales_views, status, tables
from pondreport.session import build_session
from pondreport.streaming import followups, incremental, jobs

MODULES = [tables, status, report, sales_views, log_views, models, jobs, followups, incremental]
LIST_PARAMETERS = {"zones"}


def available_jobs() -> dict:
    """Every public ``(spark, data_dir, ...)`` job function of the plan and streaming modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = str(signature.return_annotation)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns.endswith("DataFrame"):
                found[name] = fn
    return found


def _parameters(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = [v for v in value.split(",") if v] if key in LIST_PARAMETERS else value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"pondreport-{args.job}")
    df = available_jobs()[args.job](spark, args.data_dir, **_parameters(args.param))
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
