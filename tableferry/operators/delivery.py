"""Exactly-once delivery to a single table: write the rows to a staging directory, then load them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.errors import FerryError
from tableferry.operators.journal import CopyJournal
from tableferry.operators.loading import TableLoad
from tableferry.operators.staging import (
    StagedFiles,
    find_staged,
    stage_rows,
    staging_definition,
)
from tableferry.plans.manifest import CopyOptions
from tableferry.plans.targets import resolve_target_definition
from tableferry.sources import names
from tableferry.sources.definitions import TableDefinition
from tableferry.sources.files import same_file_system
from tableferry.sources.warehouse import Dataset, Warehouse


def get_loaded_row_count(journal: CopyJournal) -> int | None:
    """Return the number of rows loaded by a delivery, or None if it has not finished."""
    load_record = journal.recall("loaded")
    return load_record and load_record["rows"]


class Delivery:
    """The final stage of a copy. Progress is checkpointed in ``journal``, so a new instance can resume it.

    Cross-location copies are staged in ``import_area``. If none is given, rows are staged in a hidden
    directory under the target dataset.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        target: str,
        dataset: Dataset,
        options: CopyOptions,
        journal: CopyJournal,
        import_area: str | None = None,
    ):
        self._warehouse = warehouse
        self._target = target
        self._dataset = dataset
        self._options = options
        self._steps = journal
        self._prepared: StagedFiles | None = None
        if import_area:
            self._folder = f"{import_area}/{journal.tag}"
        else:
            self._folder = f"{dataset.folder or journal.folder}/_{journal.tag}"

    @property
    def finished(self) -> bool:
        return self._steps.done("loaded")

    @property
    def needs_rows(self) -> bool:
        """False once loading has started, after which the load must be completed from the staged files."""
        return not self._steps.done("loading")

    def prepare(
        self, source: DataFrame | StagedFiles, *, grouped: bool = False
    ) -> StagedFiles:
        """Validate and stage the rows in the target's schema and layout, unless they are already staged.

        For an export in another location, this is the only step that transfers data across locations.
        """
        schema = (
            source.schema if isinstance(source, DataFrame) else source.definition.schema
        )
        current_def = self._warehouse.describe(self._target)
        file_def = self._file_definition(self._target_definition(schema, current_def))
        if current_def is not None:
            self._warehouse.record(self._target, current_def)
        self._prepared = self._prepared_earlier(file_def) or self._write(
            source, file_def, grouped
        )
        return self._prepared

    def load(self) -> int:
        """Load the staged rows into the target, unless already loaded, and return the row count."""
        row_count = get_loaded_row_count(self._steps)
        if row_count is None:
            staged, definition = self._commit_to_load()
            load = TableLoad(
                self._warehouse,
                staged,
                self._target,
                definition,
                self._renames(definition),
                self._steps,
            )
            if self._options.truncates:
                load.replace()
            else:
                load.append()
            row_count = staged.row_count
            self._steps.record("loaded", rows=row_count)
        self._discard()
        return row_count

    def _prepared_earlier(self, file_def: TableDefinition) -> StagedFiles | None:
        fs = self._warehouse.files
        staged = find_staged(fs, self._folder)
        if staged is not None and (
            staged.definition != file_def or staged.absent_files(fs)
        ):
            self._discard()
            return None
        return staged

    def _write(
        self, source: DataFrame | StagedFiles, file_def: TableDefinition, grouped: bool
    ) -> StagedFiles:
        temp_table = f"{names.dataset_of(self._target)}.{self._steps.tag}_buckets"
        try:
            return stage_rows(
                self._warehouse,
                source,
                self._folder,
                file_def,
                grouped=grouped,
                working_table=temp_table,
            )
        except Exception:
            self._discard()
            raise

    def _discard(self) -> None:
        self._warehouse.files.discard(self._folder, self._steps.token)

    def _commit_to_load(self) -> tuple[StagedFiles, TableDefinition]:
        """Write a write-ahead record of the load, since the target's metadata may be unavailable after a crash."""
        pending_load = self._steps.recall("loading")
        if pending_load is not None:
            return StagedFiles.from_record(
                pending_load["staged"]
            ), TableDefinition.from_record(pending_load["definition"])
        staged = self._prepared
        definition = self._target_definition(
            staged.definition.schema, self._warehouse.describe(self._target)
        )
        if self._file_definition(definition) != staged.definition:
            raise FerryError(
                f"{self._target} was redefined while its rows were being prepared"
            )
        self._steps.record(
            "loading", staged=staged.to_record(), definition=definition.to_record()
        )
        return staged, definition

    def _target_definition(
        self, source_schema: StructType, current_def: TableDefinition | None
    ) -> TableDefinition:
        return resolve_target_definition(
            source_schema, self._target, current_def, self._dataset, self._options
        )

    def _renames(self, target: TableDefinition) -> bool:
        return target.takes_files and same_file_system(
            self._folder, target.folder or self._dataset.folder
        )

    def _file_definition(self, target: TableDefinition) -> TableDefinition:
        """Return the staging definition: the target's if files can be renamed into it, otherwise Parquet.

        Potentially lossy formats are always tested during staging, while the target's existing rows are intact.
        """
        if self._renames(target) or (target.takes_files and target.format != "parquet"):
            return target
        return staging_definition(target.schema, target.layout.partition_by)
