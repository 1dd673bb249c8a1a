"""Warehouse abstraction over the Spark catalog: manages datasets, each stored in one location, and their tables."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import compress
from urllib.parse import unquote

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType, UserDefinedType

from tableferry.errors import Refused
from tableferry.functions.quoting import quote_name, format_properties, quote_literal
from tableferry.functions.schemas import normalize_type, contains_type
from tableferry.functions.threads import map_parallel, get_named_lock
from tableferry.sources import names
from tableferry.sources.definitions import Layout, TableDefinition
from tableferry.sources.discovery import infer_table_definition
from tableferry.sources.files import STRICT_READ_OPTIONS, Files, has_token
from tableferry.sources.folders import shared_folder
from tableferry.sources.metastore import TableEntry, normalize_catalog_name
from tableferry.sources.partitions import (
    PartitionValues,
    clause_batches,
    folder_of_values,
    partition_clause,
    values_of_folder,
)
from tableferry.sources.records import RecordStore

_SESSION_CATALOG = "spark_catalog"
_LOCATION_PROPERTY = "region"


@dataclass(frozen=True)
class Dataset:
    """Dataset metadata. ``location`` is None if the namespace sets none; copies to or from it are then never staged."""

    location: str | None
    folder: str | None
    in_session_catalog: bool = True


class Warehouse:
    """Manages a Spark session's datasets and tables, using the naming scheme in ``tableferry.sources.names``.

    ``locations`` maps each location to its storage root, such as a bucket. Run journals are stored in
    ``state_dir``, by default under ``spark.checkpoint.dir``. Warehouses with different
    ``namespace_prefix`` values share one catalog but are isolated from each other's datasets.

    With an in-memory catalog, metadata for datasets and file tables created or loaded through a warehouse is
    also persisted next to their data, so a later process can re-register them on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str] | None = None,
        *,
        state_dir: str | None = None,
        namespace_prefix: str = "",
    ):
        self.spark = spark
        self.files = Files(spark)
        self.locations = {
            name.lower(): self.files.qualify(root)
            for name, root in (locations or {}).items()
        }
        self.namespace_prefix = namespace_prefix
        self._state_dir = state_dir
        self.forgetful = (
            spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        self._records = RecordStore(
            self.files, self.locations.values() if self.forgetful else ()
        )

    @property
    def has_lasting_state_dir(self) -> bool:
        """Whether the journal directory stays the same across process restarts."""
        return bool(
            self._state_dir or self.spark.conf.get("spark.checkpoint.dir", None)
        )

    @cached_property
    def state_dir(self) -> str:
        return self.files.qualify(
            self._state_dir or f"{shared_folder(self.spark)}/tableferry/runs"
        )

    def check_location(self, location: str) -> None:
        if location.lower() not in self.locations:
            configured = ", ".join(sorted(self.locations)) or "none"
            raise Refused(
                "unknown_location",
                f"no storage is configured in {location!r}; known: {configured}",
            )

    def root(self, location: str) -> str:
        self.check_location(location)
        return self.locations[location.lower()]

    def staging_root(self, location: str) -> str:
        return f"{self.root(location)}/_staging"

    def namespace(self, dataset: str) -> str:
        """Return the dataset's quoted Spark SQL namespace."""
        if ":" in dataset:
            return quote_name(self.namespace_prefix + names.namespace_for(dataset))
        return ".".join(map(quote_name, dataset.split(".")))

    def identifier(self, table: str) -> str:
        """Return the table's quoted Spark SQL identifier."""
        if not names.is_table(table):
            raise Refused("bad_name", f"{table!r} does not name a table")
        return f"{self.namespace(names.dataset_of(table))}.{quote_name(names.bare_name(table))}"

    def find_dataset(self, dataset: str) -> Dataset | None:
        """Look up a dataset. Return None only if the catalog reports it missing; other errors propagate."""
        if not self._has_namespace(dataset):
            return None
        details = dict(
            self.spark.sql(
                f"DESCRIBE NAMESPACE EXTENDED {self.namespace(dataset)}"
            ).collect()
        )
        location_match = re.search(
            rf"\({_LOCATION_PROPERTY},([^)]+)\)", details.get("Properties", "")
        )
        return Dataset(
            location=location_match[1].lower() if location_match else None,
            folder=(
                self.files.qualify(unquote(details["Location"]))
                if details.get("Location")
                else None
            ),
            in_session_catalog=details["Catalog Name"] == _SESSION_CATALOG,
        )

    def _has_namespace(self, dataset: str) -> bool:
        """Check whether the namespace exists, recreating it from persisted metadata if the catalog lacks it."""
        with get_named_lock(self.namespace(dataset)):
            if self.spark.catalog.databaseExists(self.namespace(dataset)):
                return True
            if location := self._records.location(self._folder_name(dataset)):
                self._create_namespace(dataset, location)
            return location is not None

    def _require_namespace(self, dataset: str) -> None:
        if not self._has_namespace(dataset):
            raise Refused("missing_dataset", f"dataset {dataset} does not exist")

    def dataset(self, dataset: str) -> Dataset:
        metadata = self.find_dataset(dataset)
        if metadata is None:
            raise Refused("missing_dataset", f"dataset {dataset} does not exist")
        return metadata

    def location_of(self, spec: str) -> str | None:
        """Return the lowercase location of a dataset or of a table's dataset."""
        return self.dataset(names.dataset_of(spec)).location

    def create_dataset(self, dataset: str, location: str) -> str:
        """Create a dataset and return the directory for its tables, under the location's storage root."""
        with get_named_lock(self.namespace(dataset)):
            if self._has_namespace(dataset):
                raise Refused("dataset_exists", f"dataset {dataset} already exists")
            self._records.add_dataset(
                self._folder_name(dataset), self.root(location), location.lower()
            )
            return self._create_namespace(dataset, location)

    def _create_namespace(self, dataset: str, location: str) -> str:
        folder = f"{self.root(location)}/{self._folder_name(dataset)}"
        self.spark.sql(
            f"CREATE NAMESPACE {self.namespace(dataset)} COMMENT {quote_literal(dataset)} LOCATION {quote_literal(folder)} "
            f"WITH DBPROPERTIES ({format_properties({_LOCATION_PROPERTY: location.lower()})})"
        )
        return folder

    def _folder_name(self, dataset: str) -> str:
        return (
            self.namespace(dataset)
            .replace("`", "")
            .lower()
            .removeprefix(f"{_SESSION_CATALOG}.")
        )

    def list_tables(self, dataset: str) -> list[str]:
        """List the dataset's tables and views by unqualified name, excluding the working tables of active runs."""
        self._require_namespace(dataset)
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {self.namespace(dataset)}"
        ).collect()
        # Detect temporary views by their empty namespace: isTemporary is wrong if they are dropped concurrently.
        registered = {
            row.tableName
            for row in table_rows
            if row.namespace and not has_token(row.tableName)
        }
        unregistered = sorted(
            self._records.tables(self._folder_name(dataset)) - registered
        )
        exists_flags = map_parallel(
            self.spark, lambda name: self.has_table(f"{dataset}.{name}"), unregistered
        )
        return sorted(registered.union(compress(unregistered, exists_flags)))

    def has_table(self, table: str) -> bool:
        identifier = self.identifier(table)
        with get_named_lock(identifier):
            return self.spark.catalog.tableExists(identifier) or self._restore(table)

    def scan(self, table: str, *, refresh: bool = False) -> DataFrame:
        """Read the full table using its catalog schema.

        Spark caches a table's file listing per session; ``refresh`` picks up files, partitions and table versions
        that other processes have added since.
        """
        if refresh and (definition := self.describe(table)):
            self.refresh(table, definition)
        elif not self.has_table(table):
            raise Refused("missing_table", f"table {table} does not exist")
        return self.spark.read.options(**STRICT_READ_OPTIONS).table(
            self.identifier(table)
        )

    def refresh(self, table: str, definition: TableDefinition) -> None:
        """Discover files and partitions added by other processes. ``definition`` must be up to date."""
        if (
            self.forgetful
            and definition.is_file_table
            and definition.layout.partition_by
            and not definition.external
        ):
            self.add_partitions(
                table,
                self._partitions_in_folder(definition) - self.list_partitions(table),
            )
        self.spark.catalog.refreshTable(self.identifier(table))

    def notice_new_files(self, table: str) -> None:
        """Refresh the cached file listing and any existing size statistics, which drive broadcast join decisions."""
        identifier = self.identifier(table)
        self.spark.catalog.refreshTable(identifier)
        if "statistics" in self._details(identifier):
            self.spark.sql(f"ANALYZE TABLE {identifier} COMPUTE STATISTICS NOSCAN")

    def describe(self, table: str) -> TableDefinition | None:
        """Return the table's definition from metadata alone, or None if the table does not exist."""
        if not self.has_table(table):
            return None
        identifier = self.identifier(table)
        details = self._details(identifier)
        schema = (
            TableEntry(self.spark, identifier).schema
            if details
            else self.spark.table(identifier).schema
        )
        definition = TableDefinition.from_catalog(schema, details)
        definition = replace(
            definition,
            folder=definition.folder and self.files.qualify(definition.folder),
        )
        return (
            self.describe(table)
            if self._forget_if_superseded(table, definition)
            else definition
        )

    def _details(self, identifier: str) -> dict:
        """Return a table's storage details, or an empty dict for a V2 table, which manages its own storage."""
        try:
            return json.loads(
                self.spark.sql(
                    f"DESCRIBE TABLE EXTENDED {identifier} AS JSON"
                ).collect()[0][0]
            )
        except AnalysisException as error:
            if error.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
                raise
            return {}

    def declare_table(
        self,
        table: str,
        schema: StructType | str,
        layout: Layout = Layout(),
        *,
        folder: str | None = None,
    ) -> None:
        """Create a Parquet table, external at ``folder`` if one is given. NOT NULL fields become REQUIRED."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folder = folder and self.files.qualify(folder)
        self.create_table(
            table,
            TableDefinition(schema, layout, external=folder is not None, folder=folder),
        )

    def attach_table(
        self,
        table: str,
        path: str,
        schema: StructType | str | None = None,
        *,
        remember: bool = True,
    ) -> None:
        """Register existing Parquet files in place as a table. See ``infer_table_definition`` for schema handling.

        With ``remember``, the registration is persisted and a later process reattaches the files as it finds them.
        """
        path = self.files.qualify(path)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        with get_named_lock(self.identifier(table)):
            definition = infer_table_definition(self.spark, self.files, path, schema)
            if remember:
                self._require_unused(table)
            self._declare(table, definition)
            if definition.layout.partition_by:
                self.sync_partitions(table)
            if remember:
                self._records.add(
                    *self._record_key(table),
                    {"attached": path, "schema": schema and schema.jsonValue()},
                )

    def create_table(self, table: str, definition: TableDefinition) -> None:
        with get_named_lock(self.identifier(table)):
            if has_token(table):
                self._declare(table, definition)
            else:
                self._require_unused(table)
                self._declare(table, definition)
                self.record(table, self.describe(table))

    def _require_unused(self, table: str) -> None:
        self._require_namespace(names.dataset_of(table))
        if self.has_table(table):
            raise Refused("table_exists", f"table {table} already exists")

    def _declare(self, table: str, definition: TableDefinition) -> None:
        identifier = self.identifier(table)
        schema = definition.schema
        folder = definition.folder if definition.external else None
        minimal_definition = TableDefinition(
            normalize_type(schema), external=definition.external, folder=folder
        )
        # DDL cannot express UDTs such as ML vectors, but Catalog.createTable accepts no layout or properties.
        if (
            contains_type(schema, UserDefinedType)
            and definition.to_ddl() == minimal_definition.to_ddl()
        ):
            self.spark.catalog.createTable(
                identifier, folder, source=definition.format, schema=schema
            )
        else:
            self.spark.sql(f"CREATE TABLE {identifier} {definition.to_ddl()}")

    def provide_table(self, table: str, definition: TableDefinition) -> None:
        """Create a table if it does not exist, tolerating concurrent creation by another run."""
        try:
            if not self.has_table(table):
                self.create_table(table, definition)
        except (PySparkException, Refused):
            if not self.has_table(table):
                raise

    def create_twin(
        self, new_table: str, table: str, definition: TableDefinition
    ) -> None:
        """Run CREATE TABLE LIKE with a different directory, restoring the properties and comment that LIKE drops."""
        identifier = self.identifier(new_table)
        properties = (
            f"TBLPROPERTIES ({format_properties(definition.properties)})"
            if definition.properties
            else ""
        )
        storage = f"LOCATION {quote_literal(definition.folder)} {properties}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {identifier} LIKE {self.identifier(table)} {storage}"
        )
        if definition.comment:
            self.spark.sql(
                f"COMMENT ON TABLE {identifier} IS {quote_literal(definition.comment)}"
            )

    def rename_table(self, table: str, new_name: str) -> None:
        new_identifier = self.identifier(new_name).removeprefix(
            f"{quote_name(_SESSION_CATALOG)}."
        )
        self.spark.sql(
            f"ALTER TABLE {self.identifier(table)} RENAME TO {new_identifier}"
        )

    def drop_table(self, table: str) -> None:
        with get_named_lock(self.identifier(table)):
            if self.has_table(table):
                self.spark.sql(f"DROP TABLE {self.identifier(table)}")
                self.record(table, None)

    def set_managed(self, table: str, managed: bool) -> None:
        """Mark a table as managed or external. A managed table's directory is moved on rename and deleted on drop."""
        TableEntry(self.spark, self.identifier(table)).alter(managed=managed)

    def overwrite(self, table: str, rows: DataFrame, **file_options: str) -> None:
        """Overwrite the whole table, even if the session defaults to dynamic partition overwrite."""
        identifier = self.identifier(table)
        if self._details(identifier):
            options = format_properties(
                {"partitionOverwriteMode": "static", **file_options}
            )
            self.spark.sql(
                f"INSERT OVERWRITE {identifier} WITH ({options}) SELECT * FROM {{rows}}",
                rows=rows,
            )
        else:
            rows.writeTo(identifier).overwrite(lit(True))

    def empty(self, table: str) -> None:
        """Remove all rows by overwriting, since ``TRUNCATE TABLE`` does not support external tables."""
        self.overwrite(
            table,
            self.spark.createDataFrame(
                [], normalize_type(self.describe(table).schema)
            ).filter("false"),
        )

    def add_partitions(self, table: str, partitions: Iterable[str]) -> None:
        """Register partitions, given as relative paths such as ``year=2024/month=1``."""
        for batch in clause_batches(map(values_of_folder, partitions)):
            self.spark.sql(
                f"ALTER TABLE {self.identifier(table)} ADD IF NOT EXISTS {' '.join(batch)}"
            )

    def drop_partitions(
        self, table: str, partitions: Iterable[PartitionValues]
    ) -> None:
        for batch in clause_batches(partitions):
            self.spark.sql(
                f"ALTER TABLE {self.identifier(table)} DROP IF EXISTS {', '.join(batch)}"
            )

    def list_partitions(self, table: str) -> set[str]:
        return {
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self.identifier(table)}"
            ).collect()
        }

    def _partitions_in_folder(self, table: TableDefinition) -> set[str]:
        return set(
            self.files.find(
                table.folder, "/".join(["*=*"] * len(table.layout.partition_by))
            )
        )

    def sync_partitions(self, table: str) -> None:
        """Add and drop catalog partitions to match the partition directories in storage."""
        self.spark.sql(f"REPAIR TABLE {self.identifier(table)} SYNC PARTITIONS")

    def partition_folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> dict[str, str]:
        """Return the storage paths of the given partitions (all by default). Table owners may set custom paths."""
        if partitions is not None and not partitions:
            return {}
        requested = partitions and {
            folder_of_values(values_of_folder(name)): name for name in partitions
        }
        paths = TableEntry(self.spark, self.identifier(table)).partition_folders(
            requested
        )
        return {
            requested[name] if requested else name: self.files.qualify(path)
            for name, path in paths.items()
        }

    def remember(self, table: str) -> None:
        """Persist a table's current metadata. Only needed for tables created or altered directly through SQL."""
        definition = self.describe(table)
        partitioned = (
            definition is not None
            and definition.is_file_table
            and definition.layout.partition_by
        )
        self.record(
            table, definition, self.partition_folders(table) if partitioned else None
        )

    def record(
        self,
        table: str,
        definition: TableDefinition | None,
        paths: Mapping[str, str] | None = None,
    ) -> None:
        """Persist a table definition, or a tombstone if None. ``paths`` maps some partitions to their directories."""
        if has_token(table):
            return
        key, record = self._record_key(table), {}
        if definition is not None and definition.is_complete:
            previous = (
                self._records.latest(*key) if definition.layout.partition_by else {}
            )
            moved = (
                previous["moved"]
                if previous.get("definition", {}).get("folder") == definition.folder
                else {}
            )
            moved |= {
                folder_of_values(values_of_folder(name)): path
                for name, path in (paths or {}).items()
            }
            moved = {
                name: path
                for name, path in moved.items()
                if unquote(path) != unquote(f"{definition.folder}/{name}")
            }
            record = {"definition": definition.to_record(), "moved": moved}
        self._records.add(*key, record)

    def _record_key(self, table: str) -> tuple[str, str]:
        return self._folder_name(names.dataset_of(table)), normalize_catalog_name(
            self.spark, names.bare_name(table)
        )

    def _restore(self, table: str) -> bool:
        """Re-register a table from persisted metadata. Skip managed or attached tables whose path no longer exists."""
        record = (
            {} if has_token(table) else self._records.latest(*self._record_key(table))
        )
        definition = (
            TableDefinition.from_record(record["definition"])
            if "definition" in record
            else None
        )
        folder = definition.folder if definition else record.get("attached")
        if folder is None or not (
            self.files.exists(folder) or (definition and definition.external)
        ):
            return False
        self._require_namespace(names.dataset_of(table))
        if definition is None:
            self.attach_table(
                table,
                folder,
                record["schema"] and StructType.fromJson(record["schema"]),
                remember=False,
            )
            return True
        identifier = self.identifier(table)
        self._declare(table, replace(definition, external=True))
        for name, partition_path in record["moved"].items():
            if self.files.exists(partition_path):
                partition = partition_clause(values_of_folder(name))
                self.spark.sql(
                    f"ALTER TABLE {identifier} ADD {partition} LOCATION {quote_literal(partition_path)}"
                )
        if definition.layout.partition_by:
            self.add_partitions(table, self._partitions_in_folder(definition))
        TableEntry(self.spark, identifier).alter(
            managed=not definition.external, schema=definition.schema
        )
        return True

    def _forget_if_superseded(self, table: str, definition: TableDefinition) -> bool:
        """Unregister a stale managed table whose directory is gone because another process published a new version."""
        if (
            not self.forgetful
            or definition.external
            or not definition.is_file_table
            or self.files.exists(definition.folder)
        ):
            return False
        persisted = self._records.latest(*self._record_key(table)).get("definition")
        if persisted is None or persisted["folder"] == definition.folder:
            return False
        with get_named_lock(self.identifier(table)):
            if self.spark.catalog.tableExists(self.identifier(table)):
                self.set_managed(table, False)
                self.spark.sql(f"DROP TABLE {self.identifier(table)}")
        return True
