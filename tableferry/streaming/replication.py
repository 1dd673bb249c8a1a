"""Replicate an append-only table to target tables with exactly-once semantics across restarts.

Spark replays an uncommitted micro-batch with the same files and batch ID. Each delivery to a target is
journaled under that ID, so a replay resumes in-progress deliveries and skips completed ones. The query
is stateless and has no watermark, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.errors import Refused
from tableferry.functions.threads import DEFAULT_PARALLELISM, map_parallel
from tableferry.operators.delivery import Delivery
from tableferry.operators.destinations import DestinationProvisioner
from tableferry.operators.exports import SharedExports
from tableferry.operators.journal import CopyJournal, open_journal
from tableferry.operators.report import Listener, Progress
from tableferry.operators.staging import StagedFiles
from tableferry.plans.manifest import APPEND, CopyOptions, Entry, Manifest
from tableferry.plans.resolve import RunPlan, TableCopy, plan_tables
from tableferry.plans.targets import resolve_target_definition
from tableferry.sources import names
from tableferry.sources.files import STRICT_READ_OPTIONS
from tableferry.sources.warehouse import Warehouse

DEFAULT_BATCH_BYTES = 64 << 30

# By default, the file source ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def replicate(
    warehouse: Warehouse,
    source: str,
    targets: Sequence[str],
    *,
    stream_id: str,
    detect_schema: bool = True,
    interval: str | None = None,
    max_bytes_per_batch: int = DEFAULT_BATCH_BYTES,
    max_files_per_batch: int | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    on_progress: Listener | None = None,
) -> StreamingQuery:
    """Start the stream ``stream_id``, or resume it from its checkpoint.

    The stream polls for new files every ``interval``, such as ``"5 minutes"``. Without an interval, it processes
    all available data and stops. All targets are validated before any rows are written; with ``detect_schema``,
    missing targets are then created. The source must be append-only: rewritten files would be ingested again.

    Each micro-batch is limited by ``max_files_per_batch`` if set, otherwise by ``max_bytes_per_batch``, but includes
    at least one file. Remaining files go into later batches, so stopping loses at most one batch's work.
    """
    options = CopyOptions(APPEND, detect_schema)
    entries = tuple(Entry(source, target, options) for target in targets)
    manifest = Manifest(names.project_of(next(iter(targets), source)), entries)
    request = {"stream": asdict(manifest)}

    def build_plan() -> dict:
        run_plan = plan_tables(warehouse, manifest)
        _check_streamable(warehouse, run_plan.copies[0].source)
        return run_plan.to_record()

    journal = open_journal(warehouse, stream_id, request, build_plan)
    plan = RunPlan.from_record(journal.plan)
    _check_streamable(warehouse, plan.copies[0].source)
    provisioner = DestinationProvisioner(warehouse, plan)
    use_shared_export = sum(copy.staged for copy in plan.copies) > 1

    reader = warehouse.spark.readStream.options(
        **STRICT_READ_OPTIONS, maxFileAge=_MAX_FILE_AGE
    )
    if max_files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream_df = reader.table(warehouse.identifier(plan.copies[0].source))
    for target in (copy.target for copy in plan.copies):
        if not warehouse.has_table(target):
            dataset = warehouse.dataset(names.dataset_of(target))
            warehouse.provide_table(
                target,
                resolve_target_definition(
                    stream_df.schema, target, None, dataset, options
                ),
            )

    def deliver_batch(batch_df: DataFrame, batch_id: int) -> None:
        exports = (
            SharedExports(warehouse, plan, journal.token, f"{batch_id}_")
            if use_shared_export
            else None
        )

        def deliver_to_target(copy: TableCopy) -> None:
            folder = f"{journal.folder}/batch-{batch_id}"
            label = f"{batch_id}_{copy.number}"
            delivery = provisioner.delivery(
                copy, CopyJournal(warehouse.files, folder, journal.token, label)
            )
            if exports and copy.staged:
                _deliver_once(
                    delivery,
                    lambda: exports.obtain(copy, lambda: batch_df),
                    copy,
                    on_progress,
                )
                exports.release(copy)
            else:
                _deliver_once(delivery, lambda: batch_df, copy, on_progress)

        # Spark has committed the previous batch and will not replay it, so its journal entries can be deleted.
        warehouse.files.discard(f"{journal.folder}/batch-{batch_id - 1}", journal.token)
        map_parallel(warehouse.spark, deliver_to_target, plan.copies, parallelism)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{journal.folder}/checkpoint"
    )
    return writer.foreachBatch(deliver_batch).trigger(**trigger).start()


def _check_streamable(warehouse: Warehouse, source: str) -> None:
    """Check that the source exists and has no partitions outside its directory, which a file stream would miss."""
    definition = warehouse.describe(source)
    if definition is None:
        raise Refused("missing_source", f"table {source} does not exist")
    if definition.is_file_table and definition.layout.partition_by:
        for folder in warehouse.partition_folders(source).values():
            if not folder.startswith(f"{definition.folder}/"):
                raise Refused(
                    "unsupported_source",
                    f"{source} keeps a partition outside its folder, in {folder}",
                )


def _deliver_once(
    delivery: Delivery,
    get_batch: Callable[[], DataFrame | StagedFiles],
    copy: TableCopy,
    on_progress: Listener | None,
) -> None:
    """Deliver a micro-batch to one target idempotently.

    A batch is a fixed list of source files, so it only needs an export when several remote targets share it.
    """
    already_delivered = delivery.finished
    if delivery.needs_rows:
        prepared = delivery.prepare(get_batch(), grouped=copy.grouped)
        Progress("prepared", copy, prepared.row_count, prepared).announce(on_progress)
    row_count = delivery.load()
    if not already_delivered:
        Progress("loaded", copy, row_count).announce(on_progress)
