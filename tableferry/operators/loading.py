"""Load a complete set of staged files into a table.

Existing rows are only ever deleted through Spark SQL statements on the table. This module directly deletes
only directories that the load itself created.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from posixpath import basename

from pyspark.sql import DataFrame

from tableferry.errors import FerryError, StagingDamaged
from tableferry.functions.threads import map_parallel, get_named_lock
from tableferry.operators.journal import CopyJournal
from tableferry.operators.layout import repartition_for_layout, write_options
from tableferry.operators.staging import (
    StagedFiles,
    find_staged,
    stage_rows,
    write_files,
)
from tableferry.sources import names
from tableferry.sources.definitions import TableDefinition
from tableferry.sources.files import (
    parent_of,
    supports_metadata_rename,
    same_file_system,
    version_id,
)
from tableferry.sources.snapshot import PENDING_COMMIT
from tableferry.sources.warehouse import Warehouse

_PARALLEL_FILE_CALLS = 32


@dataclass(frozen=True)
class TableLoad:
    """Loads staged rows into ``target``. ``definition`` describes the table after the load.

    With ``by_rename``, the files already match the target's format and layout and are renamed into place without
    being read or rewritten. Otherwise a Spark job writes the rows. ``replace`` also uses a Spark job on object
    stores, where renaming would copy the whole table from a single process. ``replace`` and ``append`` are
    idempotent: they can be interrupted at any point and retried, even by another process, without duplicating rows.
    """

    warehouse: Warehouse
    staged: StagedFiles
    target: str
    definition: TableDefinition
    by_rename: bool
    steps: CopyJournal

    def replace(self) -> None:
        if (
            self.by_rename
            and self.definition.is_complete
            and not self.definition.external
        ):
            self._swap()
        else:
            self._refill()

    def append(self) -> None:
        self.warehouse.provide_table(self.target, self.definition)
        if self.by_rename:
            self._move_in()
        elif self.definition.takes_files:
            self._relay()
        else:
            self._insert_once()

    def _swap(self) -> None:
        """Create the new version as a separate table in its own directory, then swap the table names.

        New files are moved once and old files are never moved. Readers see either the old version or the new one,
        never a mix, although the table is briefly missing during the swap.
        """
        warehouse = self.warehouse
        target = self.target
        dataset = names.dataset_of(self.target)
        new_table, old_table = (
            f"{dataset}.{self.steps.tag}_{suffix}" for suffix in ("new", "old")
        )
        parent_dir = (
            parent_of(self.definition.folder)
            if self.definition.folder
            else warehouse.dataset(dataset).folder
        )
        version_dir = f"{parent_dir}/{names.bare_name(target).lower()}-{version_id(self.steps.token)}-{self.steps.label}"
        current_def = warehouse.describe(target)
        checkpoint = self.steps.recall("placed")
        if checkpoint is None:
            transfer_files = (
                self._rename_files
                if supports_metadata_rename(parent_dir)
                else self._rewrite_files
            )
            checkpoint = {
                "old": current_def and current_def.to_record(),
                "files": transfer_files(version_dir),
            }
            self.steps.record("placed", **checkpoint)
        if missing_files := replace(
            self.staged, files=checkpoint["files"]
        ).absent_files(warehouse.files, version_dir):
            raise FerryError(
                f"{min(missing_files)} of the new version of {target} is gone; the earlier rows are kept"
            )
        old_def = checkpoint["old"] and TableDefinition.from_record(checkpoint["old"])
        if current_def is not None and current_def.folder not in (
            version_dir,
            old_def and old_def.folder,
        ):
            # Another run replaced the table before this one resumed.
            old_def = current_def

        with get_named_lock(warehouse.identifier(target)):
            if current_def is None or current_def.folder != version_dir:
                self._declare_incoming(
                    new_table,
                    replace(self.definition, external=True, folder=version_dir),
                    current_def,
                )
                self._exchange_names(new_table, old_table, current_def)
            warehouse.set_managed(target, True)
            warehouse.record(target, replace(self.definition, folder=version_dir))
        if old_def is not None:
            self._drop_outgoing(old_table, old_def)

    def _rename_files(self, folder: str) -> tuple[str, ...]:
        """Move all staged files with a single directory rename and return their names."""
        fs, staged = self.warehouse.files, self.staged
        if fs.exists(folder):
            # Resume a previous attempt's rename, since some stores rename directories file by file.
            self._move({file: f"{folder}/{file}" for file in staged.files})
        else:
            staged.check_intact(fs)
            fs.make_folder(parent_of(folder))
            fs.rename(staged.rows_folder, folder)
        return staged.files

    def _rewrite_files(self, folder: str) -> tuple[str, ...]:
        """Rewrite the staged files in one shuffle-free job, replacing any earlier output, and return the new names."""
        warehouse = self.warehouse
        temp_table = self._working_table
        warehouse.files.discard(folder, self.steps.token)
        return write_files(
            warehouse,
            self.staged,
            folder,
            self.definition,
            grouped=True,
            working_table=temp_table,
        ).files

    @property
    def _working_table(self) -> str:
        return f"{names.dataset_of(self.target)}.{self.steps.tag}_buckets"

    def _declare_incoming(
        self,
        new_table: str,
        definition: TableDefinition,
        current_def: TableDefinition | None,
    ) -> None:
        if (
            current_def is not None
            and replace(current_def, external=True) == definition
        ):
            self.warehouse.create_twin(new_table, self.target, definition)
        else:
            self.warehouse.provide_table(new_table, definition)
        self._checked(new_table, definition)
        self.warehouse.add_partitions(new_table, self.staged.partitions)

    def _exchange_names(
        self, new_table: str, old_table: str, current_def: TableDefinition | None
    ) -> None:
        """Swap the table names. Both tables are external during the swap so the catalog does not move their data."""
        warehouse, target = self.warehouse, self.target
        try:
            if current_def is not None:
                # After a crash between the renames, the old table is restored from its record and registered twice.
                warehouse.drop_table(old_table)
                warehouse.set_managed(target, False)
                warehouse.rename_table(target, old_table)
            warehouse.rename_table(new_table, target)
        except Exception:
            if current_def is not None and warehouse.has_table(new_table):
                if warehouse.has_table(old_table):
                    warehouse.rename_table(old_table, target)
                warehouse.set_managed(target, not current_def.external)
            raise

    def _drop_outgoing(self, old_table: str, old: TableDefinition) -> None:
        """Restore the replaced table's managed or external type, then drop it.

        If the table is missing from the catalog, it is first re-registered from the journal.
        """
        warehouse = self.warehouse
        if warehouse.files.exists(old.folder):
            warehouse.provide_table(old_table, replace(old, external=True))
            if warehouse.describe(old_table).folder == old.folder:
                warehouse.set_managed(old_table, not old.external)
        warehouse.drop_table(old_table)

    def _refill(self) -> None:
        """Overwrite a table in place when its path cannot change. The staged files allow recovery on failure."""
        warehouse = self.warehouse
        by_rename = self.by_rename and supports_metadata_rename(self.staged.folder)
        if not self.steps.done("overwritten"):
            self.staged.check_intact(warehouse.files)
            if warehouse.describe(self.target) != self.definition:
                self._declare_anew()
            if by_rename:
                warehouse.empty(self.target)
            else:
                warehouse.overwrite(
                    self.target, self._rows(), **write_options(self.definition)
                )
            self.steps.record("overwritten")
        if by_rename:
            self._move_in()

    def _declare_anew(self) -> None:
        """Recreate the target, truncating it first so Spark does not infer partitions from leftover directories."""
        warehouse, target = self.warehouse, self.target
        if warehouse.has_table(target):
            warehouse.empty(target)
            warehouse.drop_table(target)
        warehouse.create_table(target, self.definition)

    def _move_in(self) -> None:
        """Move the staged files into the table's directories. File names are unique, so concurrent loads are safe."""
        warehouse, staged = self.warehouse, self.staged
        if staged.row_count == 0:
            return
        target_def = self._checked(self.target, self.definition)
        table_dir = target_def.folder
        partition_dirs = warehouse.partition_folders(self.target, staged.partitions)
        for partition_dir in partition_dirs.values():
            if not same_file_system(table_dir, partition_dir):
                raise FerryError(
                    f"cannot append to {partition_dir}, which is not on the file system of {self.target}"
                )
        warehouse.record(self.target, target_def, partition_dirs)
        warehouse.add_partitions(
            self.target,
            (name for name in staged.partitions if name not in partition_dirs),
        )

        def get_destination_path(file: str) -> str:
            partition, _, name = file.rpartition("/")
            return (
                f"{partition_dirs[partition]}/{name}"
                if partition in partition_dirs
                else f"{table_dir}/{file}"
            )

        marker = (
            f"{table_dir}/{PENDING_COMMIT}_{self.steps.tag}_{basename(staged.files[0])}"
        )
        warehouse.files.make_folder(marker)
        self._move({file: get_destination_path(file) for file in staged.files})
        warehouse.files.discard(marker, self.steps.token)
        warehouse.notice_new_files(self.target)

    def _relay(self) -> None:
        """Append across file systems by restaging in a hidden directory under the target, then moving the files in."""
        fs, journal = self.warehouse.files, self.steps
        staging_dir = (
            f"{self._checked(self.target, self.definition).folder}/_{journal.tag}"
        )
        if not journal.done("relayed"):
            replace(
                self, staged=find_staged(fs, staging_dir) or self._stage_in(staging_dir)
            )._move_in()
            journal.record("relayed")
        fs.discard(staging_dir, journal.token)

    def _stage_in(self, folder: str) -> StagedFiles:
        same_layout = self.staged.definition.layout == self.definition.layout
        temp_table = self._working_table
        try:
            return stage_rows(
                self.warehouse,
                self.staged,
                folder,
                self.definition,
                grouped=same_layout,
                working_table=temp_table,
            )
        except Exception:
            self.warehouse.files.discard(folder, self.steps.token)
            raise

    def _checked(self, table: str, definition: TableDefinition) -> TableDefinition:
        """Return the table's current definition, raising if it differs from the one the files were written for."""
        current_def = self.warehouse.describe(table)
        if current_def != definition:
            raise FerryError(
                f"{table} does not have the definition that the rows for {self.target} were written to"
            )
        return current_def

    def _move(self, destinations: dict[str, str]) -> None:
        """Rename staged files not yet moved by a previous attempt. Raise if a file exists at neither path."""
        fs, staged = self.warehouse.files, self.staged
        missing_files = staged.absent_files(fs)
        if not all(
            self._each(fs.exists, (destinations[file] for file in missing_files))
        ):
            raise StagingDamaged(
                f"files that were never loaded are gone from {staged.rows_folder}"
            )

        def move_file(file: str) -> None:
            if not fs.exists(destinations[file]):
                fs.rename(f"{staged.rows_folder}/{file}", destinations[file])

        pending_files = [file for file in staged.files if file not in missing_files]
        self._each(
            fs.make_folder, {parent_of(destinations[file]) for file in pending_files}
        )
        self._each(move_file, pending_files)

    def _insert_once(self) -> None:
        """Append through a connector at most once, since it cannot report whether an interrupted write committed."""
        if self.steps.done("inserted"):
            return
        if self.steps.done("inserting"):
            raise FerryError(
                f"the outcome is unknown: an append of {self.staged.row_count} rows to {self.target} was cut off; "
                "look for them in the table, and start a new run if they are not there"
            )
        self.staged.check_intact(self.warehouse.files)
        self.steps.record("inserting")
        self._rows().write.insertInto(self.warehouse.identifier(self.target))
        self.steps.record("inserted")

    def _rows(self) -> DataFrame:
        """Read the staged rows, which are already grouped by partition. Repartition only if the layouts differ."""
        df = self.staged.read(self.warehouse.spark)
        layout = self.definition.layout
        return (
            df
            if layout == self.staged.definition.layout
            else repartition_for_layout(df, layout)
        )

    def _each(self, fn: Callable[[str], object], paths: Iterable[str]) -> list:
        """Apply ``fn`` to each path in parallel and return the results in arbitrary order.

        There may be a million paths, so each thread processes a batch.
        """
        paths = list(paths)
        batches = [
            paths[start::_PARALLEL_FILE_CALLS]
            for start in range(min(_PARALLEL_FILE_CALLS, len(paths)))
        ]
        results = map_parallel(
            self.warehouse.spark,
            lambda batch: list(map(fn, batch)),
            batches,
            len(batches),
        )
        return [result for batch in results for result in batch]
