"""Copy warehouse tables and datasets between locations."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import TextIO

from pyspark.sql import SparkSession

from tableferry.audit.datasets import EQUAL, audit_dataset
from tableferry.errors import Refused, RunFailed
from tableferry.functions.threads import DEFAULT_PARALLELISM
from tableferry.operators.repair import repair_table
from tableferry.operators.report import REPORT_COLUMNS, Progress, RunReport
from tableferry.operators.runs import resume_run, run_manifest, run_status
from tableferry.plans.manifest import read_yaml
from tableferry.plans.resolve import plan_run
from tableferry.sources.files import Files
from tableferry.sources.settings import open_warehouse
from tableferry.sources.warehouse import Warehouse
from tableferry.streaming.replication import DEFAULT_BATCH_BYTES, replicate

log = logging.getLogger(__name__)

EXIT_OK = 0
EXIT_FAILED = 1
EXIT_REFUSED = 2


def main(
    argv: Sequence[str] | None = None,
    *,
    spark: SparkSession | None = None,
    out: TextIO | None = None,
) -> int:
    """Run one command, print its report to ``out`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    out = out or sys.stdout
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("tableferry").setLevel(logging.INFO)
        spark = SparkSession.builder.appName("tableferry").getOrCreate()
    try:
        warehouse = open_warehouse(spark, read_yaml(Files(spark), args.warehouse))
        return args.command(warehouse, args, out)
    except Refused as exc:
        print(f"refused: {exc}", file=out)
        return EXIT_REFUSED
    except RunFailed as exc:
        log.error("run %s failed", exc.report.run_id, exc_info=exc.__cause__)
        _print_report(exc.report, out)
        print(exc, file=out)
        return EXIT_FAILED


def _cmd_run(warehouse: Warehouse, args: argparse.Namespace, out: TextIO) -> int:
    _print_report(
        run_manifest(
            warehouse, args.manifest, run_id=args.run_id, parallelism=args.parallelism
        ),
        out,
    )
    return EXIT_OK


def _cmd_resume(warehouse: Warehouse, args: argparse.Namespace, out: TextIO) -> int:
    _print_report(resume_run(warehouse, args.run_id, parallelism=args.parallelism), out)
    return EXIT_OK


def _cmd_status(warehouse: Warehouse, args: argparse.Namespace, out: TextIO) -> int:
    _print_report(run_status(warehouse, args.run_id), out)
    return EXIT_OK


def _cmd_plan(warehouse: Warehouse, args: argparse.Namespace, out: TextIO) -> int:
    plan = plan_run(warehouse, args.manifest)
    for dataset, location in plan.new_datasets.items():
        print(f"would create dataset {dataset} in {location}", file=out)
    _print_report(RunReport.compile("not started", plan.copies, {}), out)
    return EXIT_OK


def _cmd_audit(warehouse: Warehouse, args: argparse.Namespace, out: TextIO) -> int:
    audit_df = audit_dataset(warehouse, args.source, args.target)
    rows = sorted(audit_df.collect())
    _print_table(audit_df.columns, rows, out)
    return EXIT_OK if all(row.verdict == EQUAL for row in rows) else EXIT_FAILED


def _cmd_repair(warehouse: Warehouse, args: argparse.Namespace, out: TextIO) -> int:
    _print_report(
        repair_table(warehouse, args.source, args.target, run_id=args.run_id), out
    )
    return EXIT_OK


def _cmd_replicate(warehouse: Warehouse, args: argparse.Namespace, out: TextIO) -> int:
    def print_progress(progress: Progress) -> None:
        if progress.step == "loaded":
            print(
                f"appended {progress.row_count} rows to {progress.copy.target}",
                file=out,
            )

    options = {
        "stream_id": args.stream_id,
        "detect_schema": not args.declared,
        "interval": args.interval,
    }
    options |= {
        "max_bytes_per_batch": args.max_bytes_per_batch,
        "on_progress": print_progress,
    }
    replicate(warehouse, args.source, args.targets, **options).awaitTermination()
    return EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., int], help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument(
            "--warehouse",
            required=True,
            type=_resolve_uri,
            help="the warehouse's YAML settings",
        )
        command.set_defaults(command=handler)
        return command

    plan = add_command(
        "plan", _cmd_plan, "check a manifest and list its copies without making them"
    )
    run = add_command("run", _cmd_run, "make the copies that a manifest lists")
    resume = add_command("resume", _cmd_resume, "finish a stopped or failed run")
    status = add_command(
        "status", _cmd_status, "list which copies of a run have finished"
    )
    audit = add_command("audit", _cmd_audit, "compare two datasets table by table")
    repair = add_command(
        "repair",
        _cmd_repair,
        "copy only the partitions in which a replica differs from its source",
    )
    stream = add_command(
        "replicate",
        _cmd_replicate,
        "append what arrives in a growing table to its replicas",
    )

    for command in (plan, run):
        command.add_argument(
            "manifest", type=_resolve_uri, help="the manifest's YAML file"
        )
    for command in (run, repair):
        command.add_argument(
            "--run-id", help="a name for the run; naming an earlier run restarts it"
        )
    for command in (run, resume):
        command.add_argument(
            "--parallelism",
            type=int,
            default=DEFAULT_PARALLELISM,
            help="copies under way at once",
        )
    for command, spec_format in (
        (audit, "project:dataset"),
        (repair, "project:dataset.table"),
    ):
        command.add_argument("source", help=spec_format)
        command.add_argument("target", help=spec_format)
    for command in (resume, status):
        command.add_argument("run_id")
    stream.add_argument("source", help="project:dataset.table")
    stream.add_argument(
        "targets", nargs="+", metavar="target", help="project:dataset.table"
    )
    stream.add_argument(
        "--stream-id", required=True, help="the name under which progress is kept"
    )
    stream.add_argument(
        "--interval",
        help='keep running, such as every "5 minutes"; by default, catch up and end',
    )
    stream.add_argument(
        "--max-bytes-per-batch",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="bounds a batch's files",
    )
    stream.add_argument("--declared", action="store_true", help="never create a target")
    return parser


def _resolve_uri(path: str) -> str:
    """Resolve a path without a scheme to a local file URI, regardless of the cluster's default file system."""
    return path if ":/" in path else f"file:{Path(path).resolve()}"


def _print_report(report: RunReport, out: TextIO) -> None:
    print(f"run {report.run_id}", file=out)
    _print_table(
        REPORT_COLUMNS, (outcome.to_line() for outcome in report.outcomes), out
    )


def _print_table(
    header: Iterable[str], rows: Iterable[Sequence[object]], out: TextIO
) -> None:
    cells = [
        list(header),
        *(
            ["-" if value is None else str(value) for value in values]
            for values in rows
        ),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    for row in cells:
        print(
            "  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip(),
            file=out,
        )
