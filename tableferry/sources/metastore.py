"""Session catalog table operations that are not exposed through Spark SQL."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tableferry.functions.schemas import normalize_type
from tableferry.sources.partitions import (
    folder_of_values,
    pruning_condition,
    values_of_folder,
)


def is_case_sensitive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.caseSensitive").lower() == "true"


def normalize_catalog_name(spark: SparkSession, name: str) -> str:
    """Normalize a name's case to match how the session catalog stores it."""
    return name if name == name.lower() or is_case_sensitive(spark) else name.lower()


class TableEntry:
    """A table's session catalog entry, looked up by its Spark SQL identifier."""

    def __init__(self, spark: SparkSession, identifier: str):
        name_parts = identifier[1:-1].split("`.`")[-2:]
        self._name = [normalize_catalog_name(spark, part) for part in name_parts]
        self._spark = spark
        self._catalog = spark._jsparkSession.sharedState().externalCatalog()
        self._entry = self._catalog.getTable(*self._name)

    @property
    def schema(self) -> StructType:
        """The schema stored in the catalog. A DataFrame would list all files first and drop CHAR/VARCHAR lengths."""
        return StructType.fromJson(json.loads(self._entry.schema().json()))

    def alter(self, *, managed: bool, schema: StructType | None = None) -> None:
        """Mark the table as managed or external, and optionally set a schema with column metadata that DDL omits."""
        table_types = getattr(
            self._spark._jvm, "org.apache.spark.sql.catalyst.catalog.CatalogTableType"
        )
        field_names = self._entry.productElementNames().mkString(" ").split()
        fields = {
            name: self._entry.productElement(index)
            for index, name in enumerate(field_names)
        }
        fields["tableType"] = (
            table_types.MANAGED() if managed else table_types.EXTERNAL()
        )
        if schema is not None:
            fields["schema"] = self._spark._jsparkSession.parseDataType(
                schema.json()
            ).asNullable()
        self._catalog.alterTable(self._entry.copy(*fields.values()))
        # Only invalidate the cached entry: REFRESH TABLE would first list all of the table's files.
        self._spark._jsparkSession.sessionState().catalog().refreshTable(
            fields["identifier"]
        )

    def partition_folders(
        self, partition_names: Collection[str] | None = None
    ) -> dict[str, str]:
        """Fetch the locations of all partitions, or only those in ``partition_names``, in one catalog call.

        Partition names, including the keys of the result, use the ``folder_of_values`` format.
        """
        columns = StructType.fromJson(json.loads(self._entry.partitionSchema().json()))
        filter_columns = {name: name for name in columns.names if partition_names}
        condition = pruning_condition(
            list(map(values_of_folder, partition_names or ())), columns, filter_columns
        )
        df = self._spark.range(0).select(
            [lit(None).cast(normalize_type(c.dataType)).alias(c.name) for c in columns]
        )
        predicates = df.filter(condition)._jdf.queryExecution().analyzed().expressions()
        time_zone = self._spark.conf.get("spark.sql.session.timeZone")
        partitions = self._catalog.listPartitionsByFilter(
            *self._name, predicates, time_zone
        ).iterator()
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        folders = {}
        while partitions.hasNext():
            partition = partitions.next()
            spec = partition.spec()
            name = folder_of_values(
                {column: spec.apply(column) for column in columns.names}
            )
            if not partition_names or name in partition_names:
                folders[name] = hadoop_path(partition.location()).toString()
        return folders
