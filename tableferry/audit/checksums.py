"""Use checksums to find where a replica differs from its source without shuffling data rows.

Each task sums its row hashes, and only the partial sums are shuffled. There are no false positives.
A difference is missed only on a 64-bit hash collision, so this check suits nightly runs; use ``row_diff``
on the mismatched groups to get the exact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright, xxhash64, zeroifnull

from tableferry.audit.row_diff import DRIFT_BY_RELEASE_SQL, normalize_for_comparison
from tableferry.functions.digests import encode_for_hashing
from tableferry.functions.quoting import quote_name
from tableferry.sources.folders import read_table

# Hashes are summed in slices of this many bits, which allows 2**47 rows before a sum could overflow.
_SLICE_BITS = 16


def compare_checksums(
    source: DataFrame, replica: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each side's row count per ``by`` group, and whether the rows match, including duplicates."""
    source, replica = normalize_for_comparison(source, replica)
    keys = list(map(quote_name, by))
    digest = xxhash64(
        *(
            encode_for_hashing(col(quote_name(field.name)), field.dataType)
            for field in source.schema
        )
    )

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*keys, digest.alias("_digest"), lit(sign).alias("_sign"))

    sign = col("_sign")
    slices = [
        shiftright("_digest", offset).bitwiseAND(2**_SLICE_BITS - 1)
        for offset in range(0, 64, _SLICE_BITS)
    ]
    sums_match = [zeroifnull(F.sum(sign * value)) == 0 for value in (lit(1), *slices)]
    return (
        hash_rows(source, 1)
        .union(hash_rows(replica, -1))
        .groupBy(*keys)
        .agg(
            count_if(sign > 0).alias("source_rows"),
            count_if(sign < 0).alias("replica_rows"),
            reduce(and_, sums_match).alias("in_sync"),
        )
    )


def replica_checksums_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare checksums of the indicator replica and its source per release, scanning each table once."""
    source = read_table(spark, data_dir, "indicator_values")
    return compare_checksums(
        source, read_table(spark, data_dir, "indicator_replica"), by=["release_date"]
    )


RELEASE_SYNC_STATUS_SQL = f"SELECT release_date, source_rows, replica_rows, in_sync FROM ({DRIFT_BY_RELEASE_SQL})"
