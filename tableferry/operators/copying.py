"""Copy data without a manifest file, or run each stage of a cross-location copy as a standalone job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from tableferry.errors import Refused
from tableferry.functions.threads import DEFAULT_PARALLELISM
from tableferry.operators.delivery import Delivery
from tableferry.operators.exports import read_source
from tableferry.operators.journal import open_journal
from tableferry.operators.report import RunReport
from tableferry.operators.runs import run_manifest
from tableferry.operators.staging import (
    EXPORT,
    IMPORT,
    StagedFiles,
    find_staged,
    stage_rows,
    ensure_staging_area,
)
from tableferry.plans.manifest import TRUNCATE, CopyOptions, Entry, Manifest
from tableferry.plans.storage import StorageClaims
from tableferry.plans.targets import resolve_target_definition
from tableferry.sources import names
from tableferry.sources.files import new_token
from tableferry.sources.warehouse import Warehouse


def copy_table(
    warehouse: Warehouse,
    source: str,
    target: str,
    *,
    run_id: str | None = None,
    **options: object,
) -> RunReport:
    """Copy all rows of one table to another. ``options`` are the fields of ``CopyOptions``."""
    if not names.is_table(source):
        raise Refused("bad_name", f"{source!r} does not name a table")
    return fan_out(warehouse, source, {target: CopyOptions(**options)}, run_id=run_id)


def copy_dataset(
    warehouse: Warehouse,
    source: str,
    target: str,
    *,
    run_id: str | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    **options: object,
) -> RunReport:
    """Copy each table in the source dataset to the table of the same name in the target dataset.

    Views are reported as skipped. Tables that exist only in the target are left unchanged.
    """
    if names.is_table(source):
        raise Refused("bad_name", f"{source!r} does not name a dataset")
    return fan_out(
        warehouse,
        source,
        {target: CopyOptions(**options)},
        run_id=run_id,
        parallelism=parallelism,
    )


def fan_out(
    warehouse: Warehouse,
    source: str,
    targets: Mapping[str, CopyOptions],
    *,
    run_id: str | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
) -> RunReport:
    """Copy a table or dataset to multiple targets in one run, exporting each table only once.

    The run uses the staging areas of the first target's project.
    """
    entries = tuple(
        Entry(source, target, options) for target, options in targets.items()
    )
    manifest = Manifest(names.project_of(next(iter(targets), source)), entries)
    return run_manifest(warehouse, manifest, run_id=run_id, parallelism=parallelism)


def export_table(
    warehouse: Warehouse, source: str, *, project: str, live_source: bool = False
) -> StagedFiles:
    """Export a table to a new directory in the project's export area for the table's location."""
    location = warehouse.location_of(source)
    if location is None:
        raise Refused(
            "unknown_location",
            f"the dataset of {source} records no location to export in",
        )
    export_dir = (
        f"{ensure_staging_area(warehouse, project, EXPORT, location)}/{new_token()}"
    )
    return stage_rows(
        warehouse, read_source(warehouse, source, live=live_source), export_dir
    )


def transfer_export(
    warehouse: Warehouse, export_dir: str, location: str, *, project: str
) -> StagedFiles:
    """Copy a completed export to a new directory in the project's import area for ``location``."""
    import_dir = (
        f"{ensure_staging_area(warehouse, project, IMPORT, location)}/{new_token()}"
    )
    return stage_rows(warehouse, _complete_export(warehouse, export_dir), import_dir)


def load_staged(
    warehouse: Warehouse,
    export_dir: str,
    target: str,
    *,
    write_disposition: str = TRUNCATE,
    detect_schema: bool = True,
    run_id: str | None = None,
) -> int:
    """Load a table from the completed export in ``export_dir`` and return the row count.

    The source table is not required, and the exported files are not modified. Retrying with the same
    ``run_id`` is idempotent: an interrupted load resumes and a completed load is not repeated.
    """
    options = CopyOptions(write_disposition, detect_schema)
    dataset = warehouse.dataset(names.dataset_of(target))

    def validate_load() -> dict:
        export = _complete_export(warehouse, export_dir)
        current_def = warehouse.describe(target)
        resolve_target_definition(
            export.definition.schema, target, current_def, dataset, options
        )
        if current_def is not None:
            claims = StorageClaims(warehouse)
            claims.read("the export", export.folder)
            claims.write(target, current_def, dataset)
        return {}

    journal = open_journal(
        warehouse,
        run_id,
        {"load": [export_dir, target, asdict(options)]},
        validate_load,
    )
    delivery = Delivery(warehouse, target, dataset, options, journal.steps(1))
    if delivery.needs_rows:
        delivery.prepare(_complete_export(warehouse, export_dir))
    return delivery.load()


def _complete_export(warehouse: Warehouse, export_dir: str) -> StagedFiles:
    export = find_staged(warehouse.files, warehouse.files.qualify(export_dir))
    if export is None:
        raise Refused("unfinished_export", f"{export_dir} holds no complete export")
    return export
