"""Write data in a table's partitioned or clustered layout while avoiding small files and task skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tableferry.functions.quoting import quote_name
from tableferry.sources.definitions import Layout, TableDefinition

_SPREAD_KEY = "_ferry_spread_key"

# By default, text formats truncate timestamps to milliseconds and CSV trims whitespace. Table options override these.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_LOSSLESS_OPTIONS = {
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": _MICROSECOND_TIMESTAMP_OPTIONS
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
}
# For new tables that store free text: preserve line breaks and quotes, and distinguish empty strings from nulls.
ROUND_TRIP_OPTIONS = {
    "json": _LOSSLESS_OPTIONS["json"],
    "csv": _LOSSLESS_OPTIONS["csv"]
    | {
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "escape": '"',
        "nullValue": "\ufdd0null\ufdd0",
    },
}


def repartition_for_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Co-locate rows that belong in the same output file. Layouts without keys skip the shuffle.

    Without a shuffle, every task would write a file to every partition and bucket. A plain repartition would
    send a hot key to a single task. A rebalance avoids both: adaptive query execution splits skewed partitions
    and coalesces small ones, targeting ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    partition_keys = [col(quote_name(name)) for name in layout.partition_by]
    cluster_keys = [col(path) for path in layout.cluster_by]
    if layout.bucket_by:
        bucket_id = pmod(
            F.hash(*map(quote_name, layout.bucket_by)), lit(layout.buckets)
        )
        shuffle_keys = [*partition_keys, bucket_id]
    else:
        shuffle_keys = partition_keys or cluster_keys
    if not shuffle_keys:
        return df
    rebalanced_df = (
        df.withColumn(_SPREAD_KEY, F.hash(*shuffle_keys))
        .hint("rebalance", _SPREAD_KEY)
        .drop(_SPREAD_KEY)
    )
    return (
        rebalanced_df.sortWithinPartitions(*partition_keys, *cluster_keys)
        if cluster_keys
        else rebalanced_df
    )


def write_options(definition: TableDefinition) -> dict[str, str]:
    """Return the options needed for a lossless write, excluding any that the table already sets."""
    table_option_keys = {key.lower() for key in definition.options}
    return {
        key: value
        for key, value in _LOSSLESS_OPTIONS.get(definition.format, {}).items()
        if key.lower() not in table_option_keys
    }


def file_writer(df: DataFrame, definition: TableDefinition) -> DataFrameWriter:
    """Return a writer configured with the table definition's format, options and layout."""
    layout = definition.layout
    writer = df.write.format(definition.format).options(
        **write_options(definition), **definition.options
    )
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    if layout.bucket_by:
        writer = writer.bucketBy(layout.buckets, *layout.bucket_by)
    return writer.sortBy(*layout.sort_by) if layout.sort_by else writer
