"""Build the manifests DataFrame from YAML files."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, transform, xxhash64

from tableferry.functions.strict_yaml import load_yaml

# Map manifest keys to column names.
_OPTIONS = {
    "writeDisposition": "write_disposition",
    "detectSchema": "detect_schema",
    "targetDatasetLocation": "target_dataset_location",
}
_GLOBAL_KEYS = {"project": "job_project", "runner": "runner", **_OPTIONS}
_ENTRY_KEYS = {"source": "source_spec", "target": "target_spec", **_OPTIONS}


def read_manifests(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Read a directory recursively into one row per YAML file, with its ``manifest_path``. Nothing is validated.

    A key without a value gets an empty string. A file that a run could not parse becomes a manifest without copies.
    """

    # Nested so that executors need only PyYAML and not this package.
    def to_json(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fill_nulls(pairs: list[tuple]) -> dict:
            return {key: "" if value is None else value for key, value in pairs}

        def yaml_to_json(text: str) -> str | None:
            try:
                document = json.dumps(load_yaml(text), default=str, skipkeys=True)
            except (yaml.YAMLError, ValueError):
                return None
            return json.dumps(json.loads(document, object_pairs_hook=fill_nulls))

        for batch in batches:
            documents = pa.array(
                map(yaml_to_json, batch["text"].to_pylist()), pa.string()
            )
            yield pa.record_batch(
                [batch["manifest_path"], documents], names=["manifest_path", "json"]
            )

    files = spark.read.text(
        manifest_dir,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.{yaml,yml}",
    )
    schema = f"{_build_string_fields_ddl(_GLOBAL_KEYS)}, copies array<struct<{_build_string_fields_ddl(_ENTRY_KEYS)}>>"
    document = col("document")
    return (
        files.selectExpr("_metadata.file_path AS manifest_path", "value AS text")
        .mapInArrow(to_json, "manifest_path string, json string")
        .withColumn("document", from_json("json", schema))
        .select(
            xxhash64("manifest_path").alias("manifest_id"),
            "manifest_path",
            *_alias_fields(document, _GLOBAL_KEYS),
            transform(
                document["copies"],
                lambda entry: struct(_alias_fields(entry, _ENTRY_KEYS)),
            ).alias("copies"),
        )
    )


def _build_string_fields_ddl(keys: dict[str, str]) -> str:
    return ", ".join(f"{key} string" for key in keys)


def _alias_fields(struct_col: Column, aliases: dict[str, str]) -> list[Column]:
    return [struct_col[key].alias(name) for key, name in aliases.items()]
