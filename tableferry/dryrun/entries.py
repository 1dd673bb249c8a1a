"""Resolve the options of manifest entries and expand the entries into table copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    when,
    xxhash64,
)

from tableferry.plans.manifest import TRUNCATE

_ENTRY_FIELDS = (
    "source_spec",
    "target_spec",
    "write_disposition",
    "detect_schema",
    "target_dataset_location",
)

# A salt bucket holds about this many tables, or this fraction of all tables if that is larger. At most 100,000
# datasets therefore need more than one bucket, regardless of catalog size, so the list is safe to broadcast.
_MIN_TABLES_PER_SALT = 32
_TABLE_FRACTION_PER_SALT = 1 / 100_000


def prune_entry_fields() -> Column:
    """Select only the manifest entry fields that affect data, so that the others are never read."""
    return arrays_zip(*(col(f"copies.{field}").alias(field) for field in _ENTRY_FIELDS))


def option(entry: Column, name: str) -> Column:
    """Return the entry's option, falling back to the manifest-level value."""
    return coalesce(entry[name], col(name))


def extract_dataset_spec(spec: Column) -> Column:
    """Strip the trailing ``.table`` from a spec. A dot before a colon is part of the project name and is kept."""
    return regexp_replace(spec, r"\.[^.:]*\z", "")


def explode_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Return one row per entry that has a target, numbered by its 1-based position in the manifest.

    ``detect_schema`` is null if its value is neither true nor false. ``requested_location`` is lowercased,
    and is null if unset or if the entry overrides the manifest-level value with an empty string.
    """
    entry = col("entry")
    detect_schema = lower(coalesce(option(entry, "detect_schema"), lit("true")))
    return (
        manifests.select(
            "*", posexplode(prune_entry_fields()).alias("position", "entry")
        )
        .filter(entry["target_spec"].isNotNull())
        .select(
            "manifest_id",
            "job_project",
            (col("position") + 1).alias("entry_no"),
            "entry.source_spec",
            "entry.target_spec",
            extract_dataset_spec(entry["target_spec"]).alias("target_dataset"),
            coalesce(option(entry, "write_disposition"), lit(TRUNCATE)).alias(
                "write_disposition"
            ),
            when(detect_schema.isin("true", "false"), detect_schema == "true").alias(
                "detect_schema"
            ),
            nullif(lower(option(entry, "target_dataset_location")), lit("")).alias(
                "requested_location"
            ),
        )
    )


def exclude_views(tables: DataFrame) -> DataFrame:
    return tables.filter(col("table_type") != "VIEW")


def explode_source_specs(tables: DataFrame) -> DataFrame:
    """Key each table by both its table spec and its dataset spec, turning an OR join into an equi-join."""
    specs = array_distinct(array("table_spec", "dataset_spec"))
    return tables.select(explode(specs).alias("source_spec"), "*")


def compute_dataset_salt_counts(tables: DataFrame) -> DataFrame:
    """Return the salt bucket count (``lanes``) for each dataset that needs more than one bucket.

    Each such dataset holds at least a fixed fraction of all tables, which bounds the result size.
    """
    tables_per_salt = max(
        _MIN_TABLES_PER_SALT, tables.count() * _TABLE_FRACTION_PER_SALT
    )
    return broadcast(
        tables.groupBy(col("dataset_spec").alias("source_spec"))
        .agg(ceil(count("*") / tables_per_salt).alias("lanes"))
        .filter(col("lanes") > 1)
    )


def resolve_table_copies(
    entries: DataFrame, tables: DataFrame, salt_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row per entry and table matching its source spec, with ``source_table`` and ``target_table``.

    ``named_directly`` is false where the entry names the table's dataset.

    Adaptive query execution splits join keys with skewed input, but cannot detect skew from join fan-out.
    So a large dataset's tables are salted and its entries are replicated per salt value (``lane``). This
    bounds each key's fan-out, so a hot source becomes ordinary input skew.
    Calls on the same tables can share one result of ``compute_dataset_salt_counts`` as ``salt_counts``.
    """
    salt_counts = (
        compute_dataset_salt_counts(tables) if salt_counts is None else salt_counts
    )
    num_salts = coalesce("lanes", lit(1))
    salted_tables = (
        explode_source_specs(tables)
        .join(salt_counts, "source_spec", "left")
        .withColumn("lane", pmod(xxhash64("table_spec"), num_salts))
        .drop("lanes")
    )
    salted_entries = (
        entries.join(salt_counts, "source_spec", "left")
        .withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
        .drop("lanes")
    )
    named_directly = col("source_spec") == col("table_spec")
    target = when(named_directly, col("target_spec")).otherwise(
        concat_ws(".", "target_spec", "table_name")
    )
    # Avoid a broadcast join: Spark's size estimates ignore the explode on both sides, and salting needs the shuffle.
    return (
        salted_entries.join(salted_tables.hint("merge"), ["source_spec", "lane"])
        .withColumns({"target_table": target, "named_directly": named_directly})
        .withColumnRenamed("table_spec", "source_table")
        .drop("lane")
    )


def select_dataset_locations(
    datasets: DataFrame, key_col: str, location_col: str
) -> DataFrame:
    """Select each dataset's spec and lowercased location, aliased to the given column names."""
    return datasets.select(
        col("dataset_spec").alias(key_col),
        lower("dataset_location").alias(location_col),
    )


RESOLVED_ENTRIES_SQL = r"""
SELECT manifest_id, job_project, entry_no::INT AS entry_no, entry.source_spec, entry.target_spec,
       CASE WHEN regexp_matches(entry.target_spec, '\.[^.:]*$')
            THEN left(entry.target_spec, -position('.' IN reverse(entry.target_spec)))
            ELSE entry.target_spec END AS target_dataset,
       coalesce(entry.write_disposition, m.write_disposition, 'truncate') AS write_disposition,
       CASE lower(coalesce(entry.detect_schema, m.detect_schema, 'true'))
            WHEN 'true' THEN true WHEN 'false' THEN false END AS detect_schema,
       nullif(lower(coalesce(entry.target_dataset_location, m.target_dataset_location)), '')
           AS requested_location
FROM (SELECT *, unnest(copies) AS entry, generate_subscripts(copies, 1) AS entry_no FROM copy_manifests) m
WHERE entry.target_spec IS NOT NULL
"""

TABLE_COPIES_SQL = f"""
SELECT e.*, t.* RENAME (table_spec AS source_table),
       if(source_spec = table_spec, target_spec, target_spec || '.' || table_name) AS target_table
FROM ({RESOLVED_ENTRIES_SQL}) e JOIN warehouse_tables t ON source_spec IN (table_spec, dataset_spec)
"""
