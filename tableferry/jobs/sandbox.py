"""A temporary warehouse for testing copies of real tables without modifying real targets."""

from __future__ import annotations

import atexit
from collections.abc import Callable

import yaml
from pyspark.sql import SparkSession

from tableferry.errors import Refused
from tableferry.functions.quoting import quote_literal
from tableferry.sources.files import Files, new_token
from tableferry.sources.folders import shared_folder, table_path
from tableferry.sources.names import STANDARD_LOCATIONS
from tableferry.sources.settings import open_warehouse, register_dataset
from tableferry.sources.warehouse import Warehouse


class Sandbox(Warehouse):
    """A warehouse whose locations are directories under ``spark.checkpoint.dir``, kept until the Spark application ends.

    Datasets are isolated between sandboxes, even if their names match. Use ``settings`` to reopen the warehouse.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.data_dir = data_dir
        self.home = Files(spark).make_scratch_folder(
            f"{shared_folder(spark)}/tableferry/sandboxes"
        )
        super().__init__(
            spark,
            {location: f"{self.home}/{location}" for location in STANDARD_LOCATIONS},
            state_dir=f"{self.home}/runs",
            namespace_prefix=f"sandbox_{self.home[-12:]}_",
        )
        self._own_datasets: list[str] = []
        if not self.forgetful:
            atexit.register(self.close)

    def create_dataset(self, dataset: str, location: str) -> str:
        dataset_dir = super().create_dataset(dataset, location)
        self._own_datasets.append(dataset)
        return dataset_dir

    def close(self) -> None:
        """Drop the datasets this sandbox created so they don't persist in a metastore. Mounted files are not deleted."""
        while self._own_datasets:
            self.spark.sql(
                f"DROP NAMESPACE IF EXISTS {self.namespace(self._own_datasets.pop())} CASCADE"
            )

    @property
    def settings(self) -> dict:
        return {
            "locations": self.locations,
            "stateDir": self.state_dir,
            "namespacePrefix": self.namespace_prefix,
        }

    def restarted(self) -> Warehouse:
        """Simulate a process restart by reopening the warehouse from persisted state only."""
        clear_catalog(self)
        return open_warehouse(self.spark, self.settings)

    def mount(
        self, dataset: str, location: str, /, *tables: str, **aliases: str
    ) -> None:
        """Register tables from ``data_dir`` in a new dataset, under their own names or aliased as ``name=table``."""
        paths = {
            name: table_path(self.data_dir, table)
            for name, table in (*zip(tables, tables), *aliases.items())
        }
        register_dataset(self, dataset, location, paths)

    def save_yaml(self, name: str, document: dict) -> str:
        """Write a manifest or settings file and return its path."""
        path = f"{self.home}/{name}.yaml"
        self.files.write_text(path, yaml.safe_dump(document, sort_keys=False))
        return path


def clear_catalog(warehouse: Warehouse) -> None:
    """Drop a prefixed warehouse's datasets from an in-memory catalog to simulate process exit. Files are not modified."""
    spark = warehouse.spark
    if warehouse.forgetful and warehouse.namespace_prefix:
        dummy_path = quote_literal(f"{warehouse.state_dir}/{new_token()}")
        for (namespace,) in spark.sql(
            f"SHOW NAMESPACES LIKE {quote_literal(warehouse.namespace_prefix + '*')}"
        ).collect():
            spark.sql(f"ALTER NAMESPACE {namespace} SET LOCATION {dummy_path}")
            spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def capture_refusal(
    job: Callable[..., object], *args: object, **kwargs: object
) -> Refused | None:
    """Run a job and return the ``Refused`` exception it raises, or None if it succeeds."""
    try:
        job(*args, **kwargs)
    except Refused as refusal:
        return refusal
    return None


def get_copy_status(refusal: Refused | None) -> str:
    return "refused" if refusal else "copied"
