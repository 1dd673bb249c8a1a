"""Check whether each entry's target dataset would be found, created or rejected, and resolve its location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tableferry.dryrun.entries import (
    RESOLVED_ENTRIES_SQL,
    select_dataset_locations,
    explode_manifest_entries,
)
from tableferry.sources.folders import read_table


def check_locations(manifests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return one ``outcome`` per entry with a target. Each manifest is evaluated independently.

    A dataset in the catalog is ``existing``, or ``already_exists`` if the entry requests a location. For any
    other dataset, the first entry that requests a location gets ``create``. Later entries get ``reuse`` if they
    request no location or the same one, otherwise ``conflict``. The remaining entries get ``missing``.
    """
    # A window partition holds at most one manifest's entries. Apply the window before the join; otherwise Spark
    # would reuse the join's partitioning and send all rows for a hot dataset to one task.
    requested_location = col("requested_location")
    request = when(
        requested_location.isNotNull(), struct("entry_no", "requested_location")
    )
    first_request = F.min(request).over(
        Window.partitionBy("manifest_id", "target_dataset")
    )
    entries = explode_manifest_entries(manifests).withColumn("creator", first_request)

    existing_location = col("listed_location")
    created_location = col("creator.requested_location")
    is_after_creation = col("entry_no") > col("creator.entry_no")
    outcome = (
        when(existing_location.isNotNull() & requested_location.isNull(), "existing")
        .when(existing_location.isNotNull(), "already_exists")
        .when(col("entry_no") == col("creator.entry_no"), "create")
        .when(is_after_creation & (requested_location != created_location), "conflict")
        .when(is_after_creation, "reuse")
        .otherwise("missing")
    )
    is_valid_target = col("outcome").isin("existing", "create", "reuse")
    return (
        entries.join(
            select_dataset_locations(datasets, "target_dataset", "listed_location"),
            "target_dataset",
            "left",
        )
        .withColumn("outcome", outcome)
        .withColumn(
            "dataset_location",
            when(is_valid_target, coalesce(existing_location, created_location)),
        )
        .select(
            "manifest_id", "entry_no", "target_dataset", "outcome", "dataset_location"
        )
    )


def manifest_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the target datasets of ``copy_manifests`` against ``warehouse_datasets``."""
    manifests = read_table(spark, data_dir, "copy_manifests")
    return check_locations(manifests, read_table(spark, data_dir, "warehouse_datasets"))


DATASET_OUTCOMES_SQL = f"""
WITH entries AS ({RESOLVED_ENTRIES_SQL}), creators AS (
    SELECT manifest_id, target_dataset, min(entry_no) AS creator,
           arg_min(requested_location, entry_no) AS created_in
    FROM entries WHERE requested_location IS NOT NULL GROUP BY ALL
)
SELECT manifest_id, entry_no, target_dataset,
       CASE WHEN d.dataset_spec IS NOT NULL THEN if(requested_location IS NULL, 'existing', 'already_exists')
            WHEN creator IS NULL OR entry_no < creator THEN 'missing'
            WHEN entry_no = creator THEN 'create'
            WHEN coalesce(requested_location, created_in) = created_in THEN 'reuse'
            ELSE 'conflict' END AS outcome,
       CASE WHEN outcome = 'existing' THEN lower(d.dataset_location)
            WHEN outcome IN ('create', 'reuse') THEN created_in END AS dataset_location
FROM entries
LEFT JOIN creators USING (manifest_id, target_dataset)
LEFT JOIN warehouse_datasets d ON d.dataset_spec = target_dataset
"""
