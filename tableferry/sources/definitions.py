"""Table metadata and its conversion to and from the catalog's representation."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import StructField, StructType

from tableferry.functions.quoting import quote_names, format_properties, quote_literal
from tableferry.functions.schemas import (
    map_fields,
    mark_required,
    get_required_paths,
    walk_fields,
)

# File tables do not preserve NOT NULL, so REQUIRED field paths are stored in this table property as a JSON list.
REQUIRED_PROPERTY = "required.fields"

# Formats whose tables consist only of the data files in their folder.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "xml", "text")

# Spark's internal markers for CLUSTER BY columns, CHAR/VARCHAR types and redacted values.
_CLUSTERING_PROPERTY = "clusteringColumns"
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_REDACTED = "*********(redacted)"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, bucketing and clustering.

    ``bucket_by``, ``buckets`` and ``sort_by`` map to ``CLUSTERED BY ... SORTED BY ... INTO n BUCKETS``.
    ``cluster_by`` maps to ``CLUSTER BY``, which accepts field paths and does not fix the number of files.
    """

    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    sort_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def __post_init__(self):
        for name in ("partition_by", "bucket_by", "sort_by", "cluster_by"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    @property
    def columns(self) -> tuple[str, ...]:
        return self.partition_by + self.bucket_by + self.sort_by + self.cluster_by


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and storage settings. Two definitions are equal if their data files are interchangeable.

    ``format`` is None for views and for tables whose catalog controls their storage. ``folder`` is set by
    the user for an external table and by the catalog for a managed table.
    """

    schema: StructType
    layout: Layout = Layout()
    format: str | None = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    external: bool = False
    folder: str | None = field(default=None, compare=False)
    comment: str | None = field(default=None, compare=False)
    properties: dict[str, str] = field(default_factory=dict, compare=False)
    is_view: bool = False

    @property
    def is_file_table(self) -> bool:
        return self.format in _FILE_FORMATS

    @property
    def takes_files(self) -> bool:
        """Whether data files can be staged elsewhere and moved in. False if Spark redacted a sensitive option."""
        return self.is_file_table and _REDACTED not in self.options.values()

    @property
    def is_complete(self) -> bool:
        """Whether the table can be recreated from this definition without losing any settings."""
        return self.takes_files and _REDACTED not in self.properties.values()

    @classmethod
    def from_catalog(cls, schema: StructType, details: dict) -> TableDefinition:
        """Build a definition from a table's schema and the output of ``DESCRIBE TABLE EXTENDED ... AS JSON``."""
        properties = dict(details.get("table_properties", {}))
        required_paths = json.loads(properties.get(REQUIRED_PROPERTY, "[]"))
        required_paths += [
            path
            for path, column in walk_fields(schema)
            if column.metadata.get("mode") == "REQUIRED"
        ]
        return cls(
            schema=mark_required(
                map_fields(schema, _strip_char_varchar_metadata), required_paths
            ),
            layout=Layout(
                partition_by=details.get("partition_columns", ()),
                bucket_by=details.get("bucket_columns", ()),
                buckets=details.get("num_buckets", 0),
                sort_by=details.get("sort_columns", ()),
                cluster_by=details.get("clustering_columns", ()),
            ),
            format=details.get("provider", "").lower() or None,
            options={
                key: value
                for key, value in details.get("storage_properties", {}).items()
                if key != "path"
            },
            external=details.get("type") == "EXTERNAL",
            folder=details.get("location"),
            comment=details.get("comment"),
            properties=properties,
            is_view=details.get("type") == "VIEW",
        )

    def to_ddl(self) -> str:
        """Return the part of a ``CREATE TABLE`` statement that follows the table name."""
        layout = self.layout
        derived_keys = (REQUIRED_PROPERTY, _CLUSTERING_PROPERTY)
        properties = {
            key: value
            for key, value in self.properties.items()
            if key not in derived_keys
        }
        if required_paths := get_required_paths(self.schema):
            properties[REQUIRED_PROPERTY] = json.dumps(required_paths)
        clauses = [
            f"({self.schema.toDDL()})",
            self.format and f"USING {self.format}",
            self.options and f"OPTIONS ({format_properties(self.options)})",
            layout.partition_by
            and f"PARTITIONED BY ({quote_names(layout.partition_by)})",
            layout.cluster_by and f"CLUSTER BY ({', '.join(layout.cluster_by)})",
            layout.bucket_by and f"CLUSTERED BY ({quote_names(layout.bucket_by)})",
            layout.sort_by and f"SORTED BY ({quote_names(layout.sort_by)})",
            layout.bucket_by and f"INTO {layout.buckets} BUCKETS",
            self.external and f"LOCATION {quote_literal(self.folder)}",
            self.comment and f"COMMENT {quote_literal(self.comment)}",
            properties and f"TBLPROPERTIES ({format_properties(properties)})",
        ]
        return " ".join(clause for clause in clauses if clause)

    def to_record(self) -> dict:
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
        }

    @classmethod
    def from_record(cls, record: dict) -> TableDefinition:
        parsed = {
            "schema": StructType.fromJson(record["schema"]),
            "layout": Layout(**record["layout"]),
        }
        return cls(**(record | parsed))


def _strip_char_varchar_metadata(_: str, column: StructField) -> StructField:
    """Remove the CHAR/VARCHAR column metadata, whose presence depends on how the table was created."""
    metadata = {
        key: value
        for key, value in column.metadata.items()
        if key != _CHAR_VARCHAR_METADATA_KEY
    }
    return StructField(column.name, column.dataType, column.nullable, metadata)
