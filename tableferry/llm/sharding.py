"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

Row ``r`` of ``n`` maps to position ``p = permutation(r)``, which is slot ``p // shards`` of shard ``p % shards``.
The mapping can be computed in both directions, so a loader can look up the row in any slot without an index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tableferry.llm.batches import mix64, random_uint64
from tableferry.llm.frames import column, expand_struct
from tableferry.llm.numbering import number_rows

_FEISTEL_ROUNDS = 8


class FeistelPermutation:
    """A keyed bijection of ``range(size)``.

    The network operates on the smallest even bit width that covers the range. Out-of-range values are permuted
    again until they are in range (cycle walking; Black and Rogaway, 2002), which averages fewer than four passes.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._half = np.uint64(half_bits)
        self._mask = np.uint64((1 << half_bits) - 1)
        self._keys = random_uint64(seed, _FEISTEL_ROUNDS)

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._encipher)

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._decipher)

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = permute(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ (mix64(right ^ key) & self._mask)
        return left << self._half | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left ^ key) & self._mask), left
        return left << self._half | right


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    order_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``row_number`` (ordered by ``order_by``), ``shard`` and ``slot`` (position within the shard) columns.

    Slots are contiguous from 0 and shard sizes differ by at most one row. The result depends only on the input rows
    and the seed. Null keys sort first, tied and duplicate rows each get a distinct slot, and other columns pass
    through unchanged, including null, empty and long values. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    numbered_df, row_count = number_rows(
        df, [column(name) for name in order_by], "row_number"
    )
    permutation = FeistelPermutation(row_count, seed)

    def compute_shard_and_slot(row_numbers: pa.Array) -> pa.Array:
        slot, shard = np.divmod(
            permutation.positions(row_numbers.to_numpy()), num_shards
        )
        return pa.StructArray.from_arrays(
            [pa.array(shard, pa.int32()), pa.array(slot)], ["shard", "slot"]
        )

    shard_udf = arrow_udf(compute_shard_and_slot, "shard int, slot long")
    return expand_struct(numbered_df, shard_udf("row_number"))


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_block: int = 50_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as ``shard=<s>/block=<b>/*.parquet``.

    Each block is one sorted file of ``rows_per_block`` consecutive slots, so no task has to hold an entire shard.
    """
    blocks_df = sharded_df.withColumn("block", expr(f"slot div {int(rows_per_block)}"))
    sorted_df = blocks_df.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_df.write.partitionBy("shard", "block").parquet(path, compression="zstd")
