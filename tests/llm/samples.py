"""Sample test data. All texts, names and vectors are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "  two  blanks ",
    "née 東京 🙂",
    "\x00<s>�",
    "▁a▁",
    "12 345!",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id size count row key draw node root fingerprint record score shard slot block place ids row_key key_range"


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most two partitions."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(2)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMNS.split(), "dotted.name"]
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ta ko mi ren sul ba de lo vin ash or ne",
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
