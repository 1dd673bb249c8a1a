"""Small DataFrame builders shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def prepend_literal_columns(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend a literal column for each label."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def count_rows_with_labels(rows: DataFrame, **labels: object) -> DataFrame:
    """Return a single row with the label columns and ``row_count``."""
    return prepend_literal_columns(rows.selectExpr("count(*) AS row_count"), **labels)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null.

    Spark re-analyses the whole subplan for each union, so the unions are arranged as a balanced tree.
    """
    dfs = list(dfs)
    if len(dfs) <= 1:
        (df,) = dfs
        return df
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def create_report_df(
    spark: SparkSession, records: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from report records, using Arrow to avoid the Python workers a list would start."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*records)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], names=schema.names), schema
    )
