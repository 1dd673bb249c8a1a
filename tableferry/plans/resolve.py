"""Validate a manifest against the catalog and expand it into table copies.

Each entry is validated against the projected catalog state after all preceding entries, so it may read a
table or reuse a dataset that does not exist yet.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import cache

from tableferry.errors import Refused
from tableferry.functions.threads import map_parallel
from tableferry.plans.manifest import (
    CopyOptions,
    Entry,
    Manifest,
    as_manifest,
    blaming_entry,
)
from tableferry.plans.storage import StorageClaims
from tableferry.plans.targets import (
    is_layout_aligned,
    check_session,
    resolve_target_definition,
)
from tableferry.sources import names
from tableferry.sources.definitions import TableDefinition
from tableferry.sources.warehouse import Dataset, Warehouse


@dataclass(frozen=True)
class TableCopy:
    """A single table-to-table copy. Copies are numbered from 1 in manifest order.

    ``source_written_by`` is the latest preceding copy that writes to the source, and ``target_defined_by`` is
    the latest that creates or replaces the target; 0 means there is none. Copies of views are ``skipped``.
    ``grouped`` indicates that the source's file layout is already aligned with the target's.
    """

    number: int
    entry_no: int
    source: str
    target: str
    options: CopyOptions
    source_location: str | None
    target_location: str | None
    skipped: bool = False
    source_written_by: int = 0
    target_defined_by: int = 0
    grouped: bool = False

    @property
    def staged(self) -> bool:
        """Whether the copy crosses locations and is staged through export and import areas."""
        locations = {self.source_location, self.target_location}
        return not self.skipped and len(locations) == 2 and None not in locations


@dataclass(frozen=True)
class RunPlan:
    """The execution plan for a run. ``new_datasets`` maps each dataset to be created to its location."""

    project: str
    new_datasets: dict[str, str]
    copies: tuple[TableCopy, ...]

    def to_record(self) -> dict:
        return asdict(self)

    @classmethod
    def from_record(cls, record: dict) -> RunPlan:
        copies = (
            TableCopy(**(copy | {"options": CopyOptions(**copy["options"])}))
            for copy in record["copies"]
        )
        return cls(record["project"], record["new_datasets"], tuple(copies))


def plan_run(warehouse: Warehouse, manifest: Manifest | Mapping | str) -> RunPlan:
    """Expand a manifest into a plan of table copies. Raise ``Refused`` for the first invalid entry."""
    manifest = _qualify_names(warehouse, as_manifest(warehouse.files, manifest))
    catalog = _ProjectedCatalog(warehouse)
    specs = [
        spec for entry in manifest.entries for spec in (entry.source, entry.target)
    ]
    catalog.look_up(filter(names.is_table, specs))
    for entry_no, entry in enumerate(manifest.entries, start=1):
        with blaming_entry(entry_no):
            catalog.add_entry(entry_no, entry)
    return RunPlan(manifest.project, catalog.new_datasets, tuple(catalog.copies))


def plan_tables(warehouse: Warehouse, manifest: Manifest) -> RunPlan:
    """Call ``plan_run`` for jobs where each source must be a single table, not a dataset or a view."""
    manifest = _qualify_names(warehouse, manifest)
    for entry in manifest.entries:
        source_definition = warehouse.describe(entry.source)
        if source_definition is not None and source_definition.is_view:
            raise Refused("source_is_view", f"{entry.source} is a view, not a table")
    return plan_run(warehouse, manifest)


def _qualify_names(warehouse: Warehouse, manifest: Manifest) -> Manifest:
    """Qualify ``dataset`` and ``dataset.table`` names with the manifest's project.

    A name remains a Spark identifier only if Spark has that namespace and the project has no such dataset.
    """

    @cache
    def needs_project_prefix(dataset: str) -> bool:
        if ":" in dataset or "." in dataset or manifest.project == names.SPARK_PROJECT:
            return False
        return not warehouse.find_dataset(dataset) or bool(
            warehouse.find_dataset(f"{manifest.project}:{dataset}")
        )

    def qualify(spec: str) -> str:
        return (
            f"{manifest.project}:{spec}"
            if needs_project_prefix(names.dataset_of(spec))
            else spec
        )

    entries = []
    for entry_no, entry in enumerate(manifest.entries, start=1):
        with blaming_entry(entry_no):
            entries.append(
                Entry(qualify(entry.source), qualify(entry.target), entry.options)
            )
    return Manifest(manifest.project, tuple(entries))


class _ProjectedCatalog:
    """The projected catalog state after the entries added so far. Each object is looked up once and cached."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.new_datasets: dict[str, str] = {}
        self.copies: list[TableCopy] = []
        self._datasets: dict[str, Dataset | None] = {}
        self._tables: dict[str, TableDefinition | None] = {}
        self._new_tables: dict[str, set[str]] = defaultdict(set)
        self._written_by: dict[str, int] = {}
        self._defined_by: dict[str, int] = {}
        self._storage = StorageClaims(warehouse)

    def look_up(self, tables: Iterable[str]) -> None:
        uncached = {
            names.canonical_name(table): table
            for table in tables
            if names.canonical_name(table) not in self._tables
        }
        definitions = map_parallel(
            self.warehouse.spark, self.warehouse.describe, uncached.values()
        )
        self._tables.update(zip(uncached, definitions))

    def add_entry(self, entry_no: int, entry: Entry) -> None:
        source_dataset = self._dataset(names.dataset_of(entry.source))
        if source_dataset is None:
            raise Refused(
                "missing_source",
                f"dataset {names.dataset_of(entry.source)} does not exist",
            )
        target_dataset = self._target_dataset(
            names.dataset_of(entry.target), entry.options.target_location
        )
        for source, target in self._table_pairs(entry):
            source_definition = self._tables[names.canonical_name(source)]
            if source_definition is None:
                raise Refused("missing_source", f"table {source} does not exist")
            copy = TableCopy(
                number=len(self.copies) + 1,
                entry_no=entry_no,
                source=source,
                target=target,
                options=entry.options,
                source_location=source_dataset.location,
                target_location=target_dataset.location,
                skipped=source_definition.is_view,
                source_written_by=self._written_by.get(names.canonical_name(source), 0),
                target_defined_by=self._defined_by.get(names.canonical_name(target), 0),
            )
            if not copy.skipped:
                self._check_route(copy, source_definition)
                self._apply(copy, source_definition, target_dataset)
                copy = replace(
                    copy,
                    grouped=is_layout_aligned(
                        source_definition, self._tables[names.canonical_name(target)]
                    ),
                )
            self.copies.append(copy)

    def _dataset(self, dataset: str) -> Dataset | None:
        if dataset not in self._datasets:
            self._datasets[dataset] = self.warehouse.find_dataset(dataset)
        return self._datasets[dataset]

    def _target_dataset(self, dataset: str, location: str | None) -> Dataset:
        """Resolve the target dataset. A location requests its creation, so it must not exist before this run."""
        existing_dataset = self._dataset(dataset)
        if location is None:
            if existing_dataset is None:
                raise Refused(
                    "missing_dataset",
                    f"dataset {dataset} does not exist and no location is given",
                )
            return existing_dataset
        self.warehouse.check_location(location)
        if existing_dataset is None:
            self.new_datasets[dataset] = location
            self._datasets[dataset] = Dataset(location, folder=None)
        elif dataset not in self.new_datasets:
            raise Refused(
                "dataset_exists",
                f"a location is given, but dataset {dataset} already exists",
            )
        elif existing_dataset.location != location:
            raise Refused(
                "location_conflict",
                f"an earlier entry creates {dataset} in {existing_dataset.location}",
            )
        return self._datasets[dataset]

    def _table_pairs(self, entry: Entry) -> list[tuple[str, str]]:
        if names.is_table(entry.source):
            return [(entry.source, entry.target)]
        existing_tables = (
            []
            if entry.source in self.new_datasets
            else self.warehouse.list_tables(entry.source)
        )
        tables = sorted(self._new_tables[entry.source].union(existing_tables))
        pairs = [
            (f"{entry.source}.{table}", f"{entry.target}.{table}") for table in tables
        ]
        self.look_up(table for pair in pairs for table in pair)
        return pairs

    def _check_route(self, copy: TableCopy, source_definition: TableDefinition) -> None:
        warehouse = self.warehouse
        target_key = names.canonical_name(copy.target)
        if names.canonical_name(copy.source) == target_key:
            raise Refused(
                "self_copy", f"{copy.source} and {copy.target} are the same table"
            )
        if copy.staged:
            warehouse.check_location(copy.source_location)
            warehouse.check_location(copy.target_location)
        check_session(warehouse.spark, source_definition.schema)
        # Spark reads a table with a missing folder as empty. Fail rather than truncate what may be its last replica.
        overwrites_target = (
            copy.options.truncates and self._tables[target_key] is not None
        )
        reads_existing_files = (
            source_definition.is_file_table and not copy.source_written_by
        )
        if (
            overwrites_target
            and reads_existing_files
            and not warehouse.files.exists(source_definition.folder)
        ):
            raise Refused(
                "missing_source",
                f"the folder of {copy.source}, {source_definition.folder}, does not exist",
            )

    def _apply(
        self,
        copy: TableCopy,
        source_definition: TableDefinition,
        target_dataset: Dataset,
    ) -> None:
        source_key = names.canonical_name(copy.source)
        target_key = names.canonical_name(copy.target)
        existing_target = self._tables[target_key]
        self._storage.read(source_key, source_definition.folder)
        if existing_target is None:
            self._new_tables[names.dataset_of(copy.target)].add(
                names.bare_name(copy.target).lower()
            )
        else:
            self._storage.write(target_key, existing_target, target_dataset)
        self._tables[target_key] = resolve_target_definition(
            source_definition.schema,
            copy.target,
            existing_target,
            target_dataset,
            copy.options,
        )
        self._written_by[target_key] = copy.number
        if existing_target is None or copy.options.truncates:
            self._defined_by[target_key] = copy.number
