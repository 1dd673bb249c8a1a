"""Incrementally repair a partitioned replica by copying only the partitions that differ from the source.

The result is equivalent to a truncate without schema detection, but only changed partitions are staged and
written. Both tables are scanned to compute checksums, and matching partitions are left untouched.
"""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tableferry.audit.checksums import compare_checksums
from tableferry.errors import Refused
from tableferry.functions.conform import conform_to_schema, naming_rejected_field
from tableferry.functions.frames import create_report_df
from tableferry.functions.schemas import normalize_type, match_fields_by_name
from tableferry.operators.destinations import DestinationProvisioner
from tableferry.operators.exports import SharedExports
from tableferry.operators.journal import open_journal
from tableferry.operators.report import RunReport
from tableferry.plans.manifest import APPEND, TRUNCATE, CopyOptions, Entry, Manifest
from tableferry.plans.resolve import RunPlan, plan_tables
from tableferry.sources import names
from tableferry.sources.partitions import (
    PartitionValues,
    membership_condition,
    pruning_condition,
    values_expression,
    values_of_folder,
)
from tableferry.sources.warehouse import Warehouse


def repair_table(
    warehouse: Warehouse, source: str, target: str, *, run_id: str | None = None
) -> RunReport:
    """Replace the target's stale partitions, add missing ones, and drop those that are not in the source.

    No partition is dropped until the new rows are fully staged in the target's location. Call again with
    the same ``run_id`` to resume an interrupted repair.
    """
    manifest = Manifest(
        names.project_of(target),
        (Entry(source, target, CopyOptions(TRUNCATE, detect_schema=False)),),
    )

    def build_plan() -> dict:
        run_plan = plan_tables(warehouse, manifest)
        (table_copy,) = run_plan.copies
        _check_repairable(warehouse, table_copy.target)
        return {
            "run": run_plan.to_record(),
            "stale": _find_stale_partitions(
                warehouse, table_copy.source, table_copy.target
            ),
        }

    journal = open_journal(warehouse, run_id, {"repair": asdict(manifest)}, build_plan)
    plan = RunPlan.from_record(journal.plan["run"])
    stale_partitions = journal.plan["stale"]
    (copy,) = plan.copies
    if not stale_partitions:
        return RunReport.compile(journal.run_id, plan.copies, {copy.number: 0})

    def read_stale_partitions() -> DataFrame:
        return read_source_partitions(
            warehouse, copy.source, copy.target, stale_partitions
        )

    exports = SharedExports(warehouse, plan, journal.token)
    append_copy = replace(copy, options=CopyOptions(APPEND, detect_schema=False))
    delivery = DestinationProvisioner(warehouse, plan).delivery(
        append_copy, journal.steps(copy.number)
    )
    if delivery.needs_rows:
        delivery.prepare(
            (
                exports.obtain(copy, read_stale_partitions)
                if copy.staged
                else read_stale_partitions()
            ),
            grouped=copy.grouped,
        )
        warehouse.drop_partitions(target, stale_partitions)
    row_count = delivery.load()
    if copy.staged:
        exports.release(copy)
    return RunReport.compile(journal.run_id, plan.copies, {copy.number: row_count})


def read_source_partitions(
    warehouse: Warehouse, source: str, target: str, partitions: list[PartitionValues]
) -> DataFrame:
    """Read the source rows for the given target partitions, pre-filtering on raw columns for predicate pushdown."""
    target_definition = warehouse.describe(target)
    source_df = warehouse.scan(source, refresh=True)
    partition_cols = target_definition.layout.partition_by
    field_pairs = match_fields_by_name(source_df.schema, target_definition.schema)
    column_mapping = {
        field.name: source_field.name
        for source_field, field in field_pairs
        if source_field and field.name in partition_cols
    }
    pruned_df = source_df.filter(
        pruning_condition(partitions, target_definition.schema, column_mapping)
    )
    return conform_to_schema(
        pruned_df, target_definition.schema, partition_cols
    ).filter(membership_condition(partitions))


def _find_stale_partitions(
    warehouse: Warehouse, source: str, target: str
) -> list[PartitionValues]:
    """Return the partitions that differ. The result is bounded by those in the catalog before and after the repair."""
    partition_cols = warehouse.describe(target).layout.partition_by
    target_df = warehouse.scan(target, refresh=True)
    comparison_df = compare_checksums(
        _read_conformed_source(warehouse, source, target), target_df, partition_cols
    )
    with naming_rejected_field():
        mismatches = (
            comparison_df.filter("NOT in_sync")
            .selectExpr(values_expression(partition_cols))
            .collect()
        )
    return [dict(zip(partition_cols, values)) for (values,) in mismatches]


def _read_conformed_source(warehouse: Warehouse, source: str, target: str) -> DataFrame:
    target_definition = warehouse.describe(target)
    return conform_to_schema(
        warehouse.scan(source, refresh=True),
        target_definition.schema,
        target_definition.layout.partition_by,
    )


def _check_repairable(warehouse: Warehouse, target: str) -> None:
    """Check that dropping a target partition deletes its rows. Otherwise the repair would append to stale data."""
    definition = warehouse.describe(target)
    partition_cols = definition.layout.partition_by
    if definition.external or not definition.is_file_table or not partition_cols:
        raise Refused(
            "unsupported_target",
            f"{target} is not a managed, partitioned file table; truncate it instead",
        )

    partition_rows = (
        [list(values_of_folder(folder).values())]
        for folder in warehouse.list_partitions(target)
    )
    typed_values = (
        col("listed")[i].cast(normalize_type(definition.schema[name].dataType))
        for i, name in enumerate(partition_cols)
    )
    is_noncanonical = col("listed") != array(
        [value.cast("string") for value in typed_values]
    )
    if (
        not create_report_df(warehouse.spark, partition_rows, "listed array<string>")
        .filter(is_noncanonical)
        .isEmpty()
    ):
        raise Refused(
            "unsupported_target",
            f"{target} has partitions that SQL cannot name, such as 01 for 1",
        )
