"""Brute-force top-k vector search over bounded query-by-corpus tiles, merged by tree aggregation.

Neither side is broadcast or collected, so both can be arbitrarily large. Rows are hash-partitioned by id rather
than by value, so duplicate vectors do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tableferry.llm.batches import lengths_to_offsets, pack_lists
from tableferry.llm.frames import column

_MERGE_FAN_IN = 32

# Takes query ids, query vectors, candidate ids (sorted ascending) and candidate vectors.
# Returns the row indices and scores of the top candidates for each query.
TileSearch = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    Iterable[tuple[np.ndarray, np.ndarray]],
]


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector``, keeping rows where both are non-null and all components are finite."""
    vectors_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    all_finite = forall(
        "vector",
        lambda component: component.isNotNull() & (F.abs(component) < float("inf")),
    )
    return vectors_df.filter(col("id").isNotNull() & all_finite)


def search_tiles(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    search_fn: TileSearch,
    k: int,
    score_type: str,
    query_rows: int,
    shard_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``, breaking ties by lowest id."""
    if min(k, query_rows, shard_rows) < 1:
        raise ValueError("k and the sizes of a tile must be at least 1")
    num_blocks, num_shards = (
        max(1, -(-df.count() // size))
        for df, size in ((queries_df, query_rows), (corpus_df, shard_rows))
    )
    queries_df = queries_df.groupBy("id").agg(F.min("vector").alias("vector"))

    def group_by_tile(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ):
        replicated_df = df.select(
            col("id").alias("id"),
            col("vector").alias("vector"),
            pmod(xxhash64("id"), lit(num_buckets)).cast("int").alias(bucket_column),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_column),
        )
        # Tiles are small but compute-heavy, so adaptive query execution must not coalesce these partitions.
        num_partitions = min(
            num_blocks * num_shards,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return replicated_df.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_tile(key, block, shard):
        if not len(shard):
            block = block.slice(0, 0)
        shard = shard.sort_by("id")
        candidate_ids, results = shard["id"].to_numpy(), []
        if len(block):
            dim = max(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (block, shard)
            )
            results = list(
                search_fn(
                    block["id"].to_numpy(),
                    _to_padded_matrix(block, dim),
                    candidate_ids,
                    _to_padded_matrix(shard, dim),
                )
            )
        hit_indices = np.concatenate(
            [np.empty(0, np.int64), *(indices for indices, _ in results)]
        )
        scores = np.concatenate(
            [np.empty(0, score_type), *(scores for _, scores in results)]
        )
        hits = pa.StructArray.from_arrays(
            [pa.array(0 - scores), pa.array(candidate_ids[hit_indices])],
            ["cost", "vec_id"],
        )
        top_k = pack_lists(
            hits,
            lengths_to_offsets(
                np.array([len(indices) for indices, _ in results], np.int64)
            ),
        )
        return pa.table(
            {
                "query_id": block["id"],
                "branch": pa.repeat(key[1], len(block)),
                "best": top_k,
            }
        )

    tiles = group_by_tile(queries_df, "block", num_blocks, "shard", num_shards).cogroup(
        group_by_tile(corpus_df, "shard", num_shards, "block", num_blocks)
    )
    schema = f"query_id long, branch int, best array<struct<cost: {score_type}, vec_id: long>>"
    ranked_df = _merge_top_k(tiles.applyInArrow(search_tile, schema), num_shards, k)
    return ranked_df.select(
        "query_id", posexplode("best").alias("place", "hit")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0 - col("hit.cost")).alias("score"),
    )


def _merge_top_k(partial_df: DataFrame, num_branches: int, k: int) -> DataFrame:
    """Tree-aggregate each query's partial top-k lists, merging at most ``_MERGE_FAN_IN`` lists per group."""
    top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    merged_df = partial_df.groupBy(
        "query_id", expr(f"branch div {_MERGE_FAN_IN}").alias("branch")
    ).agg(top_k)
    return (
        merged_df
        if num_branches <= _MERGE_FAN_IN
        else _merge_top_k(merged_df, -(-num_branches // _MERGE_FAN_IN), k)
    )


def _to_padded_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(table), dim))
    value_mask = (
        np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix
