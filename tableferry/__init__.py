"""Copy warehouse tables and datasets between locations with Apache Spark."""

from tableferry.errors import (
    FerryError,
    Refused,
    RowRejected,
    RunFailed,
    StagingDamaged,
)
from tableferry.operators.copying import (
    copy_dataset,
    copy_table,
    export_table,
    fan_out,
    load_staged,
    transfer_export,
)
from tableferry.operators.repair import repair_table
from tableferry.operators.report import Progress, RunReport
from tableferry.operators.runs import resume_run, run_manifest, run_status
from tableferry.plans.manifest import CopyOptions, Entry, Manifest
from tableferry.plans.resolve import plan_run
from tableferry.sources.definitions import Layout
from tableferry.sources.warehouse import Warehouse
from tableferry.streaming.replication import replicate

__all__ = [
    "CopyOptions",
    "Entry",
    "FerryError",
    "Layout",
    "Manifest",
    "Progress",
    "Refused",
    "RowRejected",
    "RunFailed",
    "RunReport",
    "StagingDamaged",
    "Warehouse",
    "copy_dataset",
    "copy_table",
    "export_table",
    "fan_out",
    "load_staged",
    "plan_run",
    "repair_table",
    "replicate",
    "resume_run",
    "run_manifest",
    "run_status",
    "transfer_export",
]
