"""Open a warehouse from a settings file.

::

    locations:                      # storage root for each location
      us: s3a://acme-us/warehouse
      eu: s3a://acme-eu/warehouse
    stateDir: s3a://acme-us/runs    # optional: where journals are stored
    namespacePrefix: prod_          # optional
    datasets:                       # optional: registered if not already in the catalog
      acme:sales:
        location: us
        tables:
          orders: s3a://acme-us/landing/orders
          refunds: {path: s3a://acme-us/landing/refunds, schema: "id bigint, day date"}
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tableferry.errors import Refused
from tableferry.functions.threads import map_parallel
from tableferry.sources.warehouse import Warehouse

_KEYS = {"locations", "stateDir", "namespacePrefix", "datasets"}


def open_warehouse(spark: SparkSession, settings: object) -> Warehouse:
    if not isinstance(settings, Mapping) or not _KEYS.issuperset(settings):
        raise Refused(
            "bad_settings",
            f"warehouse settings may have only the keys {', '.join(sorted(_KEYS))}",
        )
    warehouse = Warehouse(
        spark,
        settings.get("locations"),
        state_dir=settings.get("stateDir"),
        namespace_prefix=settings.get("namespacePrefix") or "",
    )
    for dataset, config in (settings.get("datasets") or {}).items():
        if not isinstance(config, Mapping) or not config.get("location"):
            raise Refused("bad_settings", f"dataset {dataset} needs a location")
        register_dataset(
            warehouse,
            dataset,
            config["location"],
            config.get("tables") or {},
            remember=False,
        )
    return warehouse


def register_dataset(
    warehouse: Warehouse,
    dataset: str,
    location: str,
    tables: Mapping[str, str | Mapping],
    *,
    remember: bool = True,
) -> None:
    """Register a dataset and its Parquet tables in the catalog. Each table has a path and an optional schema."""

    def register_table(name: str) -> None:
        table_config = (
            tables[name]
            if isinstance(tables[name], Mapping)
            else {"path": tables[name]}
        )
        if not table_config.get("path") or not {"path", "schema"}.issuperset(
            table_config
        ):
            raise Refused(
                "bad_settings",
                f"table {dataset}.{name} needs a path and may have a schema",
            )
        if not warehouse.has_table(f"{dataset}.{name}"):
            warehouse.attach_table(
                f"{dataset}.{name}", remember=remember, **table_config
            )

    if warehouse.find_dataset(dataset) is None:
        warehouse.create_dataset(dataset, location)
    map_parallel(warehouse.spark, register_table, tables)
