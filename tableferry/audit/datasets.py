"""Check, table by table, that two datasets have the same tables, schemas and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tableferry.audit.contents import read_dataset_tables
from tableferry.audit.row_diff import drift
from tableferry.functions.frames import create_report_df
from tableferry.functions.schemas import normalize_type
from tableferry.functions.threads import map_parallel
from tableferry.sources.warehouse import Warehouse

EQUAL = "equal"

_COUNT_COLUMNS = ("source_rows", "target_rows", "missing_rows", "extra_rows")
_AUDIT_DDL = (
    f"table_name string, {' bigint, '.join(_COUNT_COLUMNS)} bigint, verdict string"
)


def audit_dataset(warehouse: Warehouse, source: str, target: str) -> DataFrame:
    """Return one audit row per table name in either dataset. Views are skipped, as they are when copying.

    ``verdict`` is the first match among ``source_only``, ``target_only``, ``schema_differs`` (column
    names, order or types), ``rows_differ`` and ``equal``. Rows are compared exactly, as in ``row_diff``,
    and only if the schemas match. Tables are compared eagerly and in parallel, one query per table,
    so that no query plan grows with the number of tables.
    """
    source_dfs = read_dataset_tables(warehouse, source)
    target_dfs = read_dataset_tables(warehouse, target)

    def audit_table(name: str) -> list:
        (row,) = _compare_tables(source_dfs.get(name), target_dfs.get(name)).collect()
        return [name, *map(row.asDict().get, _COUNT_COLUMNS), row.verdict]

    rows = map_parallel(
        warehouse.spark, audit_table, sorted(source_dfs.keys() | target_dfs.keys())
    )
    return create_report_df(warehouse.spark, rows, _AUDIT_DDL)


def _compare_tables(source: DataFrame | None, target: DataFrame | None) -> DataFrame:
    if target is None:
        return source.selectExpr("count(*) AS source_rows", "'source_only' AS verdict")
    if source is None:
        return target.selectExpr("count(*) AS target_rows", "'target_only' AS verdict")
    if normalize_type(source.schema) != normalize_type(target.schema):
        combined_df = source.selectExpr("true AS in_source").union(
            target.selectExpr("false AS in_source")
        )
        return combined_df.selectExpr(
            "count_if(in_source) AS source_rows",
            "count_if(NOT in_source) AS target_rows",
            "'schema_differs' AS verdict",
        )
    return drift(source, target).select(
        "source_rows",
        col("replica_rows").alias("target_rows"),
        "missing_rows",
        "extra_rows",
        when(col("in_sync"), EQUAL).otherwise("rows_differ").alias("verdict"),
    )
