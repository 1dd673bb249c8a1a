"""Strict, order-independent comparison of results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def row_multiset(rows: DataFrame | list) -> Counter:
    """Count occurrences of each row. Keying by ``repr`` makes NaN equal to itself and distinguishes -0.0 from 0.0."""
    return Counter(
        repr(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, *, signed_zero: bool = True
) -> None:
    """Assert that column names, order and types, and the multiset of rows, match the DuckDB result."""
    expected = run_sql(sql, data_dir)
    assert actual_df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    ]

    def to_multiset(table: pa.Table) -> Counter:
        rows = (tuple(row.values()) for row in table.to_pylist())
        if not signed_zero:
            rows = (
                tuple(
                    value + 0.0 if isinstance(value, float) else value for value in row
                )
                for row in rows
            )
        return row_multiset(list(rows))

    actual_rows = to_multiset(actual_df.toArrow())
    expected_rows = to_multiset(expected)
    unexpected_rows = actual_rows - expected_rows
    missing_rows = expected_rows - actual_rows
    assert (unexpected_rows.most_common(3), missing_rows.most_common(3)) == ([], [])
