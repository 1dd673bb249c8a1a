"""Run a ready-made job or report on a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.audit import checksums, profile, row_diff
from tableferry.dryrun import copy_plan, locations, preflight, validation, volume
from tableferry.jobs import datasets, manifests, schemas, tables

_COPY_JOB_MODULES = (tables, schemas, datasets, manifests)
_REPORT_MODULES = (
    row_diff,
    checksums,
    profile,
    validation,
    copy_plan,
    locations,
    preflight,
    volume,
)


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions whose parameters are exactly ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _COPY_JOB_MODULES + _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tableferry.jobs", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds each table as <name>.parquet"
        )
        job_parser.add_argument(
            "--output",
            help="a new folder for the whole result; by default its start is shown",
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    result = args.job(SparkSession.builder.getOrCreate(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
