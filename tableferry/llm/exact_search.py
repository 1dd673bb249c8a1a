"""Exact top-k inner product search using tiled matrix multiplication, partial selection and a tree merge."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tableferry.llm.tiles import search_tiles, select_valid_vectors

_MAX_PRODUCT_ELEMENTS = 1 << 20
_LONG_MAX = 2**63 - 1


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    scale: float | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_rows: int = 8192,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` by inner product: ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    With ``scale``, each component ``x`` is quantized to ``floor(scale * x)`` and scores are exact integers, clamped to
    the range of a long. Otherwise scores are doubles. Ties go to the smaller id, and a query never matches its own id.
    A query with fewer than ``k`` candidates returns them all, so the result is empty if either input is empty.

    Rows with a null id or vector, or a null or non-finite component, are ignored. Shorter vectors are zero-padded.
    Duplicate corpus rows are separate candidates; queries are deduplicated by id, keeping the smallest vector.
    A tile holds about ``query_rows`` queries and ``shard_rows`` candidates.
    """

    def search(
        query_ids, query_block, candidate_ids, shard
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        products = (
            _iter_inner_products(query_block, shard)
            if scale is None
            else _iter_integer_inner_products(query_block, shard, scale)
        )
        for query_id, scores in zip(query_ids, products):
            candidate_indices = np.flatnonzero(candidate_ids != query_id)
            top_indices = candidate_indices[top_k_indices(scores[candidate_indices], k)]
            yield top_indices, scores[top_indices]

    valid_dfs = (
        select_valid_vectors(df, id_column, vector_column) for df in (queries, corpus)
    )
    return search_tiles(
        *valid_dfs,
        search,
        k,
        "double" if scale is None else "long",
        query_rows,
        shard_rows,
    )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest scores without sorting. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )


def _iter_inner_products(
    query_block: np.ndarray, shard: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query's scores, batching the matrix products to bound their size."""
    step = max(1, _MAX_PRODUCT_ELEMENTS // len(shard))
    for start in range(0, len(query_block), step):
        yield from query_block[start : start + step] @ shard.T


def _iter_integer_inner_products(
    query_block: np.ndarray, shard: np.ndarray, scale: float
) -> Iterator[np.ndarray]:
    """Yield each query's exact integer scores after quantization.

    Doubles represent integer sums below 2**53 exactly. Pairs that might exceed that use arbitrary-precision integers.
    """
    query_block, shard = (
        np.nan_to_num(np.floor(vectors * scale)) for vectors in (query_block, shard)
    )
    l1_norms = np.abs(shard).sum(axis=1)
    to_python_int = np.frompyfunc(int, 1, 1)
    for query, products in zip(query_block, _iter_inner_products(query_block, shard)):
        inexact = l1_norms * np.abs(query).max(initial=0) >= 2**52
        scores = np.where(inexact, 0, products).astype(np.int64)
        if inexact.any():
            scores[inexact] = (
                to_python_int(shard[inexact]) @ to_python_int(query)
            ).clip(-_LONG_MAX, _LONG_MAX)
        yield scores
