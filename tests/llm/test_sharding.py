import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tableferry.llm.queries import shuffled_shards
from tableferry.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.compare import row_multiset
from tests.helpers import explain_plan, session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    row_numbers = np.arange(size)
    positions = permutation.positions(row_numbers)
    assert (
        sorted(positions)
        == permutation.row_numbers(positions).tolist()
        == row_numbers.tolist()
    )


def test_permutation_is_uncorrelated_depends_on_seed_and_supports_large_tables():
    row_numbers = np.arange(5000)
    positions_a, positions_b = (
        FeistelPermutation(5000, seed).positions(row_numbers) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef(
                [row_numbers, positions_a, positions_b, np.roll(positions_a, 1)]
            )
            - np.eye(4)
        ).max()
        < 0.06
    )
    large_permutation = FeistelPermutation(10**15, 0)
    assert np.array_equal(
        large_permutation.row_numbers(large_permutation.positions(row_numbers)),
        row_numbers,
    )
    with pytest.raises(ValueError):
        large_permutation.positions([-1])


def test_shard_and_slot_are_derived_from_id_rank(spark, tmp_path):
    rows = [
        (n * n - 500, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)]) for n in range(1003)
    ]
    table(spark, rows[::-1], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    contents = [(text or "").encode() for _, text in rows]
    positions = FeistelPermutation(1003, 0).positions(range(1003)).tolist()
    expected = [
        (
            doc_id,
            len(content) + 1,
            zlib.crc32(content),
            "rows",
            position % 16,
            position // 16,
            None,
        )
        for (doc_id, _), content, position in zip(rows, contents, positions)
    ]
    assert row_multiset(shuffled_shards(spark, str(tmp_path))) == row_multiset(expected)


def test_null_tied_and_duplicate_rows_get_same_slots_regardless_of_partitioning(spark):
    rows = [
        (key, text)
        for key in (None, 1, 1, 2)
        for text in (*EDGE_CASE_TEXTS, "x" * 200_000)
    ]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    assignments = assign_shards(docs, 3).collect()
    assert sorted(3 * row.slot + row.shard for row in assignments) == list(
        range(len(rows))
    )
    assert row_multiset(
        [(row.doc_id, row.text, row.key_range) for row in assignments]
    ) == row_multiset([(*row, "extra") for row in rows])
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert row_multiset(assign_shards(docs.repartition(3), 3)) == row_multiset(
            assignments
        )


def test_plan_stays_small_with_many_partitions_and_avoids_per_row_json_parsing(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 5000}):
        plan = explain_plan(
            assign_shards(spark.range(100, numPartitions=2).toDF("doc_id"), 16),
            "simple",
        )
    assert len(plan) < 20_000 and "from_json" not in plan


def test_written_blocks_contain_consecutive_slots_in_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, ["a"] * 25), 2),
        f"{tmp_path}/out",
        rows_per_block=5,
    )
    files = sorted(tmp_path.glob("out/shard=0/*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9], [10, 11, 12]]


def test_empty_table_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []
