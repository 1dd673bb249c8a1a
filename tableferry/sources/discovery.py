"""Infer a table definition from externally written Parquet files, without inferring types from values."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, substr
from pyspark.sql.types import StringType, StructField, StructType

from tableferry.errors import Refused
from tableferry.functions.schemas import find_common_type
from tableferry.sources.definitions import Layout, TableDefinition
from tableferry.sources.files import STRICT_READ_OPTIONS, Files, escape_glob
from tableferry.sources.metastore import is_case_sensitive
from tableferry.sources.partitions import values_of_folder

_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


def infer_table_definition(
    spark: SparkSession, files: Files, path: str, schema: StructType | None = None
) -> TableDefinition:
    """Return an external table definition covering every file at or under a qualified path.

    Unless a schema is given, it is merged from all file footers. Columns that appear only in partition paths are
    typed as strings, so ``007`` stays distinct from ``7``. Conflicting schemas or folder layouts are rejected.
    """
    patterns = (
        set()
        if files.is_file(path)
        else _subfolder_patterns(_list_files(spark, path), path)
    )
    is_partitioned = any("=" in pattern for pattern in patterns)
    if is_partitioned and (
        len(patterns) > 1 or not re.fullmatch("([^/=]+=/)+", min(patterns))
    ):
        found = ", ".join(repr(pattern) for pattern in sorted(patterns))
        raise Refused(
            "conflicting_files",
            f"the files in {path} do not all lie in like partition folders: {found}",
        )

    fields, partition_by = (
        list(_infer_merged_schema(spark, path) if schema is None else schema),
        [],
    )
    for name in values_of_folder(min(patterns).rstrip("/")) if is_partitioned else ():
        matching_names = [
            field.name for field in fields if field.name.lower() == name.lower()
        ]
        partition_by.append(matching_names[0] if matching_names else name)
        fields += [] if matching_names else [StructField(name, StringType())]
    options = _RECURSIVE_LOOKUP_OPTIONS if any(patterns) and not is_partitioned else {}
    return TableDefinition(
        StructType(fields),
        Layout(partition_by),
        options=options,
        external=True,
        folder=path,
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(**_RECURSIVE_LOOKUP_OPTIONS)
        .load(escape_glob(folder))
        .select("path")
    )


def _subfolder_patterns(files_df: DataFrame, folder: str) -> set[str]:
    """Return the files' distinct subfolder patterns, e.g. ``year=/month=/``, with ``*`` for non-partition folders."""
    relative_dir = regexp_replace(substr("path", lit(len(folder) + 2)), "[^/]*$", "")
    pattern = regexp_replace(
        regexp_replace(relative_dir, "=[^/]*", "="), "(?<![^/])[^/=]+/", "*/"
    )
    return {row[0] for row in files_df.select(pattern).distinct().collect()}


def _infer_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Merge the schemas of all Parquet files at or under a path.

    Spark merges the footers in a job but requires identical types. On a type conflict, split the files in half,
    merge each half recursively and find their common type.
    """
    reader = spark.read.options(
        **STRICT_READ_OPTIONS, **_RECURSIVE_LOOKUP_OPTIONS, mergeSchema="true"
    )
    normalize_case = str if is_case_sensitive(spark) else str.lower

    def merge(paths: list[str]) -> StructType:
        try:
            return reader.parquet(*map(escape_glob, paths)).schema
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
        if paths == [path]:
            # Ignore task numbers so that files from the same write sort together.
            paths = sorted(
                (row.path for row in _list_files(spark, path).collect()),
                key=_without_task_number,
            )
        return find_common_type(
            merge(paths[: len(paths) // 2]),
            merge(paths[len(paths) // 2 :]),
            normalize_case,
        )

    return merge([path])


def _without_task_number(path: str) -> str:
    return re.sub(r"/part-\d+", "/", path)
