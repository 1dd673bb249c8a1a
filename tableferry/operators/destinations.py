"""Provision the target datasets and import areas for a run."""

from __future__ import annotations

from tableferry.errors import FerryError
from tableferry.operators.delivery import Delivery
from tableferry.operators.journal import CopyJournal
from tableferry.operators.staging import IMPORT, ensure_staging_area
from tableferry.plans.resolve import RunPlan, TableCopy
from tableferry.sources import names
from tableferry.sources.warehouse import Warehouse


class DestinationProvisioner:
    """Creates a plan's new datasets and import areas once, before any data is exported.

    The plan was validated when the run first started, so a new dataset that already exists was created by a
    previous attempt of the same run and is not an error.
    """

    def __init__(self, warehouse: Warehouse, plan: RunPlan):
        self._warehouse = warehouse
        self._datasets = {}
        locations = {
            names.dataset_of(copy.target): copy.target_location for copy in plan.copies
        }
        for dataset_name, location in (locations | plan.new_datasets).items():
            if (
                dataset_name in plan.new_datasets
                and warehouse.find_dataset(dataset_name) is None
            ):
                warehouse.create_dataset(dataset_name, location)
            dataset = warehouse.find_dataset(dataset_name)
            if dataset is None or dataset.location != location:
                raise FerryError(
                    f"dataset {dataset_name} was dropped or moved after the run was planned"
                )
            self._datasets[dataset_name] = dataset
        import_locations = {copy.target_location for copy in plan.copies if copy.staged}
        self._import_areas = {
            loc: ensure_staging_area(warehouse, plan.project, IMPORT, loc)
            for loc in import_locations
        }

    def delivery(self, copy: TableCopy, journal: CopyJournal) -> Delivery:
        dataset = self._datasets[names.dataset_of(copy.target)]
        import_area = self._import_areas[copy.target_location] if copy.staged else None
        return Delivery(
            self._warehouse, copy.target, dataset, copy.options, journal, import_area
        )
