"""DataFrame helpers shared by the operators. Nothing here runs Python on executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tableferry.functions.quoting import quote_name
from tableferry.sources.files import Files
from tableferry.sources.folders import shared_folder

BROADCAST_ROWS = 500_000
HOT_KEYS = 50_000
SALT_ROWS = 4096


def column(name: str) -> Column:
    """Reference a top-level column, quoting its name so that special characters are taken literally."""
    return col(quote_name(name))


def make_unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def expand_struct(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing columns of the same name."""
    name = make_unique_column_name(rows, "record")
    rows = rows.withColumn(name, struct_column)
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def sanitize_text(name: str) -> Column:
    """Cast a column to string, turning nulls into empty strings and invalid UTF-8 into replacement characters."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. A null id is in no fold."""
    return (
        crc32(column(id_column).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def fingerprint(*values: Column) -> Column:
    """Compute a 128-bit hash of the values."""
    return struct(
        xxhash64(lit(1), *values).alias("high"), xxhash64(lit(2), *values).alias("low")
    )


def row_fingerprint(rows: DataFrame) -> Column:
    """Compute a fingerprint of all columns. Maps and variants, which Spark cannot hash, are cast to strings."""
    values = []
    for name, dtype in rows.dtypes:
        value = column(name)
        values += [
            value.isNull(),
            value.cast("string") if "map<" in dtype or "variant" in dtype else value,
        ]
    return fingerprint(*values)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame as Parquet in the cluster's shared folder, kept until the application ends.

    This truncates the lineage, survives executor loss, and lets later steps benefit from column pruning.
    """
    spark = rows.sparkSession
    path = (
        Files(spark).make_scratch_folder(f"{shared_folder(spark)}/tableferry/llm")
        + "/rows"
    )
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether a materialized table of narrow rows is small enough to broadcast."""
    return rows.count() <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table ``is_broadcastable``; otherwise leave it to a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def join_skewed(
    rows: DataFrame, table: DataFrame, key: str, count_column: str, how: str = "inner"
) -> DataFrame:
    """Run a skew-tolerant inner, left or left anti join against a materialized table with one narrow row per key.

    The table's ``count_column`` holds each key's frequency in ``rows`` and is dropped from the result. A table of at
    most ``BROADCAST_ROWS`` rows is broadcast whole. Otherwise only hot keys are broadcast: those with more than
    ``1 / HOT_KEYS`` of the total count, so there are fewer than ``HOT_KEYS`` of them. Rows with hot keys are joined
    map-side, and only the rest are shuffled.
    """
    num_keys, total_rows = table.agg(count("*"), F.sum(count_column)).first()
    if num_keys <= BROADCAST_ROWS:
        return rows.join(broadcast(table.drop(count_column)), key, how)
    hot_keys = broadcast(
        table.filter(col(count_column) > total_rows // HOT_KEYS).drop(count_column)
    )
    shuffle_joined = rows.join(hot_keys, key, "left_anti").join(
        table.drop(count_column), key, how
    )
    return (
        shuffle_joined
        if how == "left_anti"
        else shuffle_joined.union(rows.join(hot_keys, key))
    )


def join_salted(rows: DataFrame, skewed_df: DataFrame, key: str) -> DataFrame:
    """Inner join wide ``rows``, one per key, with a materialized ``skewed_df`` of distinct rows, salting hot keys.

    A key is hot if its count in ``skewed_df`` exceeds both ``SALT_ROWS`` and ``1 / HOT_KEYS`` of the total. Those rows
    are hashed into salt buckets of about that size, and the matching wide row is replicated to each bucket. Only the
    hot keys are broadcast, never their rows.
    """
    salt = make_unique_column_name(rows.join(skewed_df, key), "salt")
    bucket_size = max(skewed_df.count() // HOT_KEYS, SALT_ROWS)
    hot_keys = materialize(
        skewed_df.groupBy(key)
        .agg(ceil(count("*") / bucket_size).alias(salt))
        .filter(col(salt) > 1)
    )
    if hot_keys.isEmpty():
        return rows.join(skewed_df, key)
    hot_keys = broadcast(hot_keys)
    replicated = rows.join(hot_keys, key).withColumn(
        salt, explode(sequence(lit(0), col(salt) - 1))
    )
    salted = skewed_df.join(hot_keys, key).withColumn(
        salt, pmod(row_fingerprint(skewed_df)["low"], col(salt))
    )
    hot_joined = replicated.hint("merge").join(salted, [key, salt]).drop(salt)
    return rows.join(skewed_df.join(hot_keys, key, "left_anti"), key).union(hot_joined)


def number_duplicates(rows: DataFrame, name: str) -> DataFrame:
    """Number the duplicates of each narrow row from 0 by counting and regenerating them, ``SALT_ROWS`` at a time."""
    count_column = make_unique_column_name(rows, f"{name}_count")
    counts = rows.groupBy(*map(column, rows.columns)).agg(
        count("*").alias(count_column)
    )
    chunks = counts.withColumn(
        name, explode(sequence(lit(0), col(count_column) - 1, lit(SALT_ROWS)))
    )
    indices = sequence(name, least(col(name) + SALT_ROWS, count_column) - 1)
    return (
        chunks.repartition(*map(column, chunks.columns))
        .withColumn(name, explode(indices))
        .drop(count_column)
    )


def bounded_sample(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample the ``limit`` rows with the smallest hashes. A threshold pre-filter keeps the final task's sort small."""
    row_hash = xxhash64(lit(seed), *map(column, rows.columns))
    fraction = (2 * limit + 100) / max(rows.count(), 1)
    return (
        rows.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(limit)
    )
