"""Approximate nearest neighbour search using a few stable random projections (Sun, Wang, Qin, Zhang and Lin, 2014).

Under ``m`` Gaussian projections, a squared distance is scaled by a chi-square variable with ``m`` degrees of freedom.
A kd-tree yields candidates in order of projected distance, and each is verified against the original vectors. The
search terminates early once any vector closer than the k-th best would have been seen with high probability.

Maximum inner product search is reduced to nearest neighbour search by appending a component that equalizes all norms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, exists, lit

from tableferry.llm.batches import l2_normalize_rows
from tableferry.llm.tiles import search_tiles, select_valid_vectors

_LEAF_ROWS = 64
_MAX_BATCH_SIZE = 1024
_DISTANCE_TOLERANCE = 1e-3


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square inverse CDF by bisection, using the series for the incomplete gamma function."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class KdTree:
    """A kd-tree that bisects along the widest dimension, down to leaves of ``_LEAF_ROWS`` with bounding boxes."""

    def __init__(self, points: np.ndarray):
        leaves = list(self._split(points, np.arange(len(points))))
        self._low = np.array([points[rows].min(axis=0) for rows in leaves])
        self._high = np.array([points[rows].max(axis=0) for rows in leaves])
        self._rows = np.resize(np.concatenate(leaves), (len(leaves), _LEAF_ROWS))
        self._points = points[self._rows]
        self._squares = (self._points**2).sum(axis=2)
        # Only the last leaf can be partially filled. Give its padding an infinite distance so it is never returned.
        self._squares.ravel()[len(points) :] = np.inf

    def _split(self, points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= _LEAF_ROWS:
            yield rows
            return
        node_points = points[rows]
        split_index = -(-len(rows) // _LEAF_ROWS) // 2 * _LEAF_ROWS
        rows = rows[
            np.argpartition(
                node_points[:, np.ptp(node_points, axis=0).argmax()], split_index
            )
        ]
        yield from self._split(points, rows[:split_index])
        yield from self._split(points, rows[split_index:])

    def neighbours(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances from ``point``, nearest first, in growing batches.

        Leaves are visited lazily in order of bounding box distance. A row is yielded only once no unvisited
        bounding box is closer.
        """
        deltas = point - point.clip(self._low, self._high)
        lower_bounds = np.einsum("ij,ij->i", deltas, deltas)
        leaves = np.argsort(lower_bounds)
        rows = np.empty(0, np.int64)
        distances = np.empty(0, point.dtype)
        num_visited = 0
        batch_size = _LEAF_ROWS // 2
        while num_visited < len(leaves):
            next_leaves = leaves[num_visited : 4 * num_visited + 4]
            num_visited = 4 * num_visited + 4
            products = self._points.take(next_leaves, axis=0).reshape(
                -1, len(point)
            ) @ (2 * point)
            rows = np.concatenate([rows, self._rows[next_leaves].ravel()])
            distances = np.concatenate(
                [
                    distances,
                    self._squares[next_leaves].ravel() - products + point @ point,
                ]
            )
            is_ready = distances < (
                lower_bounds[leaves[num_visited]]
                if num_visited < len(leaves)
                else np.inf
            )
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(distances[ready])]
            while len(ready):
                yield rows.take(ready[:batch_size]), distances.take(ready[:batch_size])
                ready = ready[batch_size:]
                batch_size = min(4 * batch_size, _MAX_BATCH_SIZE)
            rows = rows[~is_ready]
            distances = distances[~is_ready]


class ProjectedIndex:
    """Random projection index over all vectors in a shard. Requires ascending ``ids`` and nonzero vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self._ids, self._vectors = ids, vectors
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        unit_vectors = np.column_stack(
            [scaled, np.sqrt(sq_norms.max() - sq_norms)]
        ) / math.sqrt(sq_norms.max())
        self._single = unit_vectors[:, :-1].astype(np.float32)
        self._rounding = unit_vectors.shape[1] * np.finfo(np.float32).eps
        self._directions = np.random.default_rng(seed).standard_normal(
            (unit_vectors.shape[1], projections)
        )
        self._tree = KdTree((unit_vectors @ self._directions).astype(np.float32))
        self.verified = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int, quantile: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and inner products of the top ``k`` candidates verified before early termination.

        Candidates are scored in float32, and those within rounding error of the top ``k`` are rescored in float64.
        """
        unit_query = l2_normalize_rows(query[None] / np.abs(query).max())[0]
        point = (unit_query @ self._directions[:-1]).astype(np.float32)
        unit_query = unit_query.astype(np.float32)
        rows = np.empty(0, np.int64)
        cosines = np.empty(0, np.float32)
        max_distance = np.inf
        for batch, distances in self._tree.neighbours(point):
            batch = batch[
                (distances <= max_distance) & (self._ids.take(batch) != query_id)
            ]
            self.verified += len(batch)
            rows = np.concatenate([rows, batch])
            cosines = np.concatenate(
                [cosines, self._single.take(batch, axis=0) @ unit_query]
            )
            if len(cosines) >= k:
                min_cosine = np.partition(cosines, -k)[-k] - 2 * self._rounding
                is_candidate = cosines >= min_cosine
                rows = rows[is_candidate]
                cosines = cosines[is_candidate]
                max_distance = quantile * (2 - 2 * min_cosine) + _DISTANCE_TOLERANCE
            if distances[-1] > max_distance:
                break
        scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
        top_k = np.lexsort((rows, -scores))[:k]
        return rows[top_k], scores[top_k]


def approximate_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    projections: int = 16,
    confidence: float = 0.95,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_rows: int = 1024,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product.

    Columns: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Every vector is indexed, and each true neighbour is found with probability at least ``confidence``. There is no
    cap on candidates: the less separated the neighbours are from the rest, the more vectors are verified. Scores are
    exact in double precision, and ties go to the smaller id.

    Zero vectors are excluded. Other invalid rows, duplicates and empty inputs are handled as in ``exact_top_k``.
    """
    if projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "projections must be at least 1, and confidence between 0 and 1"
        )
    quantile = chi_square_quantile(confidence, projections)

    def search_tile(query_ids, query_vectors, shard_ids, shard_vectors):
        index = ProjectedIndex(shard_ids, shard_vectors, projections, seed)
        return (
            index.search(query_id, query, k, quantile)
            for query_id, query in zip(query_ids, query_vectors)
        )

    is_nonzero = exists("vector", lambda component: component != 0)
    valid_dfs = (
        select_valid_vectors(df, id_column, vector_column).filter(is_nonzero)
        for df in (queries, corpus)
    )
    return search_tiles(*valid_dfs, search_tile, k, "double", query_rows, shard_rows)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours also present in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        approximate.select(join_keys).distinct().withColumn("hit", lit(1.0)),
        join_keys,
        "left",
    )
    return joined.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]
