"""Read the contents of tables and datasets, as full rows or summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline_outer, lit, struct

from tableferry.functions.frames import (
    prepend_literal_columns,
    create_report_df,
    union_by_name,
)
from tableferry.functions.quoting import quote_name
from tableferry.functions.threads import map_parallel
from tableferry.sources import names
from tableferry.sources.warehouse import Warehouse


def compute_table_stats(df: DataFrame) -> DataFrame:
    """Return one row with ``column_count``, ``row_count``, and ``null_cells`` across all top-level columns."""
    non_null_counts = ", ".join(f"count({quote_name(name)})" for name in df.columns)
    return df.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts}) AS filled"
    ).selectExpr(
        "array_size(filled) AS column_count",
        "row_count",
        "aggregate(filled, 0L, (nulls, cells) -> nulls + row_count - cells) AS null_cells",
    )


def read_dataset_tables(warehouse: Warehouse, dataset: str) -> dict[str, DataFrame]:
    """Return a DataFrame for each table in a dataset, keyed by unqualified name. Views are excluded."""

    def scan_table(name: str) -> DataFrame | None:
        table = f"{dataset}.{name}"
        definition = warehouse.describe(table)
        if definition.is_view:
            return None
        warehouse.refresh(table, definition)
        return warehouse.scan(table)

    tables = warehouse.list_tables(dataset)
    return {
        name: df
        for name, df in zip(tables, map_parallel(warehouse.spark, scan_table, tables))
        if df is not None
    }


def dataset_census(warehouse: Warehouse, dataset: str) -> DataFrame:
    """Return ``compute_table_stats`` for each table in a dataset, with ``table_name`` and ``dataset_location``."""
    location = warehouse.location_of(dataset)
    tables = read_dataset_tables(warehouse, dataset)
    if not tables:
        ddl = "table_name string, dataset_location string, column_count int, row_count bigint, null_cells bigint"
        return create_report_df(warehouse.spark, [], ddl)

    def summarize_table(name: str) -> DataFrame:
        return prepend_literal_columns(
            compute_table_stats(tables[name]),
            table_name=name,
            dataset_location=location,
        )

    return union_by_name(map_parallel(warehouse.spark, summarize_table, tables))


def dataset_rows(warehouse: Warehouse, dataset: str) -> DataFrame:
    """Union all tables in a dataset, adding ``table_name`` and filling missing columns with null."""
    tables = read_dataset_tables(warehouse, dataset)
    if not tables:
        return create_report_df(warehouse.spark, [], "table_name string")
    return union_by_name(
        prepend_literal_columns(df, table_name=name) for name, df in tables.items()
    )


def build_column_report(warehouse: Warehouse, table: str) -> DataFrame:
    """Return one row per top-level column of a table's stored schema, with its null count."""
    df = warehouse.scan(table)
    columns = [
        struct(
            lit(names.bare_name(table)).alias("table_name"),
            lit(column_no).alias("column_no"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString().partition("<")[0]).alias("data_type"),
            lit(not field.nullable).alias("is_required"),
            lit(field.metadata.get("comment"))
            .cast("string")
            .alias("column_description"),
            count_if(col(quote_name(field.name)).isNull()).alias("null_count"),
        )
        for column_no, field in enumerate(warehouse.describe(table).schema, start=1)
    ]
    return df.agg(array(columns).alias("columns")).select(inline_outer("columns"))


TABLE_STATS_SQL = """(
    SELECT len(filled)::INT AS column_count, row_count,
           (len(filled) * row_count - list_sum(filled))::BIGINT AS null_cells
    FROM (SELECT [*COLUMNS(* EXCLUDE (row_count))] AS filled, row_count
          FROM (SELECT count(COLUMNS(*)), count(*) AS row_count FROM {}))
)"""
