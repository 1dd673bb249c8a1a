"""Stage rows as files: one Spark job writes them to a folder, and a commit marker records completion.

A project has one export area per source location and one import area per target location. Runs share these
staging areas, but each run is isolated in a folder named after its token.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType, StructType

from tableferry.errors import RowRejected, StagingDamaged, StagingReadError
from tableferry.functions.conform import conform_to_schema, naming_rejected_field
from tableferry.functions.digests import compute_column_checksum
from tableferry.functions.quoting import quote_name
from tableferry.functions.schemas import normalize_type
from tableferry.operators.layout import repartition_for_layout, file_writer
from tableferry.plans.targets import check_session
from tableferry.sources import names
from tableferry.sources.definitions import Layout, TableDefinition
from tableferry.sources.files import STRICT_READ_OPTIONS, Files, parent_of
from tableferry.sources.warehouse import Warehouse

EXPORT = "export"
IMPORT = "import"

_COMMIT_MARKER = "_receipt.json"
_TALLY_PATIENCE_SECONDS = 60


@dataclass(frozen=True)
class StagedFiles:
    """Commit marker metadata for ``folder``. ``files`` are relative to the successful attempt's subfolder."""

    folder: str
    attempt: str
    definition: TableDefinition
    row_count: int
    files: tuple[str, ...]

    @property
    def rows_folder(self) -> str:
        return f"{self.folder}/{self.attempt}"

    @property
    def partitions(self) -> list[str]:
        return sorted({parent_of(file) for file in self.files} - {""})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the staged files with the recorded schema, which is preserved even if there are no rows."""
        reader = spark.read.format(self.definition.format).options(
            **(self.definition.options | STRICT_READ_OPTIONS)
        )
        schema = normalize_type(self.definition.schema)
        df = reader.schema(schema).load(self.rows_folder)
        return (
            df.select(*map(quote_name, schema.names))
            if self.definition.layout.partition_by
            else df
        )

    def absent_files(self, files: Files, moved_to: str | None = None) -> set[str]:
        """Return the files missing from a single listing of the staging folder, or of ``moved_to`` if given."""
        return set(self.files).difference(
            _list_data_files(files, moved_to or self.rows_folder, self.definition)
        )

    def check_intact(self, files: Files) -> None:
        if missing_files := self.absent_files(files):
            raise StagingDamaged(
                f"{len(missing_files)} of {len(self.files)} files are gone from {self.rows_folder}"
            )

    def to_record(self) -> dict:
        return {**vars(self), "definition": self.definition.to_record()}

    @classmethod
    def from_record(cls, record: dict) -> StagedFiles:
        parsed = {
            "definition": TableDefinition.from_record(record["definition"]),
            "files": tuple(record["files"]),
        }
        return cls(**(record | parsed))


def ensure_staging_area(
    warehouse: Warehouse, project: str, direction: str, location: str
) -> str:
    """Return the path of a project's export or import area in a location, creating it if needed."""
    area_path = f"{warehouse.staging_root(location)}/{names.slugify(project)}_{direction}_{location.lower()}"
    warehouse.files.make_folder(area_path)
    return area_path


def staging_definition(
    schema: StructType, partition_by: tuple[str, ...] = ()
) -> TableDefinition:
    """Build the table definition for staged data. Parquet is lossless, and zstd reduces cross-location transfer."""
    return TableDefinition(
        schema, Layout(partition_by), options={"compression": "zstd"}
    )


def find_staged(files: Files, folder: str) -> StagedFiles | None:
    """Return the files staged in a folder, or None if no write has been committed there."""
    record = files.read_record(f"{folder}/{_COMMIT_MARKER}")
    return record and StagedFiles.from_record(record | {"folder": folder})


def stage_rows(
    warehouse: Warehouse,
    origin: DataFrame | StagedFiles,
    folder: str,
    definition: TableDefinition | None = None,
    *,
    grouped: bool = False,
    working_table: str | None = None,
) -> StagedFiles:
    """Write rows under ``folder`` with ``write_files``, then write the commit marker.

    Each attempt writes to its own subfolder, so partial output from a failed attempt is never read.
    """
    rows_folder = f"{folder}/rows-{uuid.uuid4().hex[:12]}"
    staged = write_files(
        warehouse,
        origin,
        rows_folder,
        definition,
        grouped=grouped,
        working_table=working_table,
    )
    warehouse.files.write_record(f"{folder}/{_COMMIT_MARKER}", staged.to_record())
    return staged


def write_files(
    warehouse: Warehouse,
    origin: DataFrame | StagedFiles,
    rows_folder: str,
    definition: TableDefinition | None,
    *,
    grouped: bool,
    working_table: str | None,
) -> StagedFiles:
    """Write rows to a new folder using the definition's schema, format and layout, and count them.

    Without a definition, the input schema is kept. Input already ``grouped`` for the layout is not shuffled.
    Spark only supports bucketed writes through the catalog; ``working_table`` names the temporary table to use.

    Formats other than Parquet can be lossy depending on their options, so their files are read back, and rows
    that changed in the round trip are rejected.
    """
    folder, _, attempt = rows_folder.rpartition("/")
    with _open_origin(warehouse, origin) as source_df, naming_rejected_field():
        definition = definition or staging_definition(normalize_type(source_df.schema))
        check_session(warehouse.spark, definition.schema)
        conformed_df = conform_to_schema(
            source_df, definition.schema, definition.layout.partition_by
        )
        if not grouped:
            conformed_df = repartition_for_layout(conformed_df, definition.layout)
        observation = Observation()
        metric_exprs = _write_metrics(conformed_df.schema, definition)
        writer = file_writer(
            conformed_df.observe(observation, *metric_exprs), definition
        )
        if definition.layout.bucket_by:
            warehouse.drop_table(working_table)
            writer.option("path", rows_folder).saveAsTable(
                warehouse.identifier(working_table)
            )
            warehouse.drop_table(working_table)
        else:
            writer.save(rows_folder)

    staged = StagedFiles(
        folder,
        attempt,
        definition,
        0,
        tuple(_list_data_files(warehouse.files, rows_folder, definition)),
    )
    metrics = _get_observed_metrics(observation)
    if definition.format != "parquet":
        metrics = metrics or conformed_df.agg(*metric_exprs).first().asDict()
        _check_round_trip(
            metrics,
            staged.read(warehouse.spark).agg(*metric_exprs).first().asDict(),
            conformed_df.schema,
        )
    row_count = metrics["rows"] if metrics else staged.read(warehouse.spark).count()
    if isinstance(origin, StagedFiles) and row_count != origin.row_count:
        raise StagingDamaged(
            f"{origin.rows_folder} holds {row_count} rows, not {origin.row_count}"
        )
    if row_count and not staged.files:
        raise StagingDamaged(
            f"{row_count} rows were written to {rows_folder}, but it lists no files"
        )
    return replace(staged, row_count=row_count)


def _write_metrics(schema: StructType, definition: TableDefinition) -> list[Column]:
    checksum_fields = [] if definition.format == "parquet" else schema
    checksums = (
        compute_column_checksum(field).alias(f"digest_{i}")
        for i, field in enumerate(checksum_fields)
    )
    return [count(lit(1)).alias("rows"), *checksums]


def _get_observed_metrics(observation: Observation) -> dict:
    """Return the write metrics, or an empty dict on timeout. They arrive as an event, which Spark may drop under load."""
    metrics: dict = {}
    fetch_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    fetch_thread.start()
    fetch_thread.join(_TALLY_PATIENCE_SECONDS)
    return dict(metrics)


def _check_round_trip(expected: dict, actual: dict, schema: StructType) -> None:
    mismatched_fields = [
        field
        for i, field in enumerate(schema)
        if expected[f"digest_{i}"] != actual[f"digest_{i}"]
    ]
    if mismatched_fields:
        # Prefer reporting a string column: text that splits a row in two also corrupts the other columns.
        rejected_field = min(
            mismatched_fields,
            key=lambda field: not isinstance(field.dataType, StringType),
        )
        raise RowRejected(
            rejected_field.name,
            "holds a value that the target's format and options would change",
        )


@contextmanager
def _open_origin(
    warehouse: Warehouse, origin: DataFrame | StagedFiles
) -> Iterator[DataFrame]:
    """Yield ``origin`` as a DataFrame. For staged files, distinguish read failures from write failures."""
    if isinstance(origin, DataFrame):
        yield origin
        return
    origin.check_intact(warehouse.files)
    try:
        yield origin.read(warehouse.spark)
    except Exception as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise StagingReadError(
            f"a file in {origin.rows_folder} cannot be read"
        ) from error


def _list_data_files(
    files: Files, rows_folder: str, definition: TableDefinition
) -> list[str]:
    return files.find(
        rows_folder, "*=*/" * len(definition.layout.partition_by) + "[!_.]*"
    )
