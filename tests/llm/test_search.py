import math

import numpy as np
import pytest

from tableferry.llm import queries
from tableferry.llm.exact_search import exact_top_k
from tableferry.llm.projected_search import (
    KdTree,
    ProjectedIndex,
    approximate_top_k,
    chi_square_quantile,
    recall,
)
from tableferry.sources.folders import read_table
from tests.compare import assert_matches_sql, row_multiset
from tests.llm.samples import table, with_conflicting_columns

VECTORS = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 1.0]),
    (902, [math.nan] * 3),
    (903, [-math.inf] * 3),
    (None, [9.0] * 3),
]


def brute_force_top_k(query_rows, candidate_rows, k, convert=float):
    result = []
    for query_id, query in query_rows:
        dot_products = (
            (sum(convert(a) * convert(b) for a, b in zip(query, vector)), n)
            for n, vector in candidate_rows
        )
        top_k = sorted(
            (hit for hit in dot_products if hit[1] != query_id),
            key=lambda hit: (-hit[0], hit[1]),
        )[:k]
        result += [
            (query_id, rank, n, score) for rank, (score, n) in enumerate(top_k, start=1)
        ]
    return result


@pytest.fixture(scope="module")
def tied_rows():
    """Return vectors on a coarse grid, a third of them identical, plus a duplicate row and a shorter vector."""
    grid = np.random.default_rng(0).choice([-1.0, -0.5, 0.25, 2.0], (120, 3)).tolist()
    return [
        *((n, grid[0] if n % 3 == 0 else vector) for n, vector in enumerate(grid)),
        (1, grid[1]),
        (500, [4.0]),
    ]


def test_exact_search_matches_brute_force_across_many_tiles_and_two_merge_levels(
    spark, tied_rows
):
    rows = [
        *tied_rows,
        (501, [0.0] * 3),
        (502, [0.1234, -0.0001, 3e5 + 0.001]),
        (503, [0.3, 0.7, 3e5 + 0.002]),
    ]
    query_rows = rows[:5] + rows[-3:]
    input_dfs = (
        with_conflicting_columns(table(spark, input_rows + INVALID_VECTORS, VECTORS))
        for input_rows in (query_rows * 2, rows)
    )
    result = exact_top_k(*input_dfs, 7, scale=1024, query_rows=8, shard_rows=3)
    assert row_multiset(result) == row_multiset(
        brute_force_top_k(query_rows, rows, 7, lambda x: math.floor(1024 * x))
    )


def test_overflowing_scores_are_clamped_to_long_range(spark):
    vectors = table(spark, [(0, [1e30]), (1, [1e30]), (2, [-1e30])], VECTORS)
    result = exact_top_k(vectors.filter("vec_id = 0"), vectors, 5, scale=1024)
    assert row_multiset(result) == row_multiset(
        [(0, 1, 1, 2**63 - 1), (0, 2, 2, 1 - 2**63)]
    )


@pytest.mark.parametrize("k", [7, 200])
def test_projected_search_breaks_ties_by_id_and_skips_invalid_vectors(
    spark, tied_rows, k
):
    vectors = with_conflicting_columns(
        table(
            spark, [*tied_rows, *INVALID_VECTORS, (904, [0.0] * 3), (905, [])], VECTORS
        )
    )
    result = approximate_top_k(
        vectors.filter("vec_id < 6 OR vec_id > 899"),
        vectors,
        k,
        confidence=0.9999,
        shard_rows=70,
    )
    assert row_multiset(result) == row_multiset(
        brute_force_top_k(tied_rows[:6], tied_rows, k)
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_returns_no_rows_without_candidates_or_queries(spark, search):
    single_df = table(spark, [(0, [1.0])], VECTORS)
    empty_df = table(spark, [], VECTORS)
    assert [
        search(*input_dfs, 3).collect()
        for input_dfs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [[]] * 3


def test_quantized_neighbours_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.quantized_neighbours(spark, data_dir),
        queries.QUANTIZED_NEIGHBOURS_SQL,
        data_dir,
    )


def test_projected_search_meets_recall_threshold_on_corpus(spark, data_dir):
    vectors = read_table(spark, data_dir, "embeddings")
    exact = exact_top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)
    assert recall(queries.projected_neighbours(spark, data_dir), exact) >= 0.9


@pytest.mark.parametrize(
    "probability, degrees, value",
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.95, 16, 26.2962)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-4)


@pytest.mark.parametrize("size", [1, 64, 65, 3000])
def test_kd_tree_yields_each_point_once_in_distance_order(size):
    points = np.random.default_rng(size).normal(size=(size, 3))
    indices = np.concatenate(
        [batch for batch, _ in KdTree(points).neighbours(np.ones(3))]
    )
    assert np.array_equal(indices, np.argsort(((points - 1) ** 2).sum(axis=1)))


def test_early_termination_skips_most_of_a_clustered_corpus():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(50, 48))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids[np.arange(5000) % 50] + rng.normal(0, 0.02, (5000, 48))
    ) * rng.uniform(0.9, 1, (5000, 1))
    index = ProjectedIndex(np.arange(5000), vectors, 16, 0)
    quantile = chi_square_quantile(0.95, 16)
    hits = 0
    for query in vectors[:50]:
        hits += len(
            set(index.search(-1, query, 10, quantile)[0])
            & set(np.argsort(vectors @ query)[-10:])
        )
    assert hits >= 0.9 * 500 and index.verified < 0.1 * 50 * 5000
