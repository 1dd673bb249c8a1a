import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tableferry.llm import frames
from tableferry.llm.hypergeometric import (
    sample_multivariate_hypergeometric,
    permute_index,
    split_quotas,
)
from tableferry.llm.mixing import MixConfig, mix_sources, plan_mix
from tableferry.llm.queries import words_in_mix
from tests.compare import row_multiset
from tests.helpers import explain_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS = "doc_id long, text string, source string"
SOURCES = ["hot"] * 5 + ["B", "a", "é", "", None, None, "z", "z", "z"]
ROWS = [
    (n, generate_text(n, 5 + n % 40), SOURCES[n % len(SOURCES)]) for n in range(700)
]
ROWS += [(1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
    (2000, None, "wordless"),
    (None, "no id", "z"),
]
ROWS += [ROWS[0]] * 20 + [(2001, "", "a")] * 3


def redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_each_source_meets_redistributed_target_without_python_udfs(spark, tmp_path):
    table(spark, ROWS, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = Counter()
    sampled_words = Counter()
    source_by_doc_id = {doc_id: source for doc_id, _, source in ROWS}
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    targets = redistributed_targets(sizes)
    result = words_in_mix(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", explain_plan(result, "simple")
    )
    rows = result.collect()
    assert row_multiset([row[:2] for row in rows]) == row_multiset(
        [(doc_id, len(split_words(text))) for doc_id, text, _ in ROWS]
    )
    for row in rows:
        source = source_by_doc_id[row.doc_id]
        sampled_words[source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_words[source] - target) <= 23 for source, target in targets.items()
    )


def test_shards_get_balanced_disjoint_blocks_regardless_of_partitioning(spark):
    docs = table(spark, ROWS, DOCUMENTS)
    config = MixConfig({"hot": 3, None: 1}, 1.0, 3, block_words=64, min_shards=5)
    plan = plan_mix(docs, config).collect()
    blocks = {
        (row.source, row.block, row.shard) for row in plan if row.epoch is not None
    }
    block_counts = Counter(shard for *_, shard in blocks)
    assert len(blocks) == len({block[:2] for block in blocks}) and {
        block[0] for block in blocks
    } == {"hot", None}
    # A source's last block may be too short to contain any document's midpoint.
    assert (
        sorted(block_counts) == [0, 1, 2, 3, 4]
        and max(block_counts.values()) - min(block_counts.values()) <= 3
    )
    assert row_multiset(plan_mix(docs.repartition(3), config)) == row_multiset(plan)


def test_duplicate_rows_are_distributed_across_their_source(spark):
    docs = table(
        spark, [(n if n % 3 else 0, "one two", "web") for n in range(900)], DOCUMENTS
    )
    duplicates = (
        plan_mix(docs, MixConfig([1], budget=0.5)).where("doc_id = 0").collect()
    )
    assert sorted(row.copy for row in duplicates) == list(range(300))
    assert {row.start // 180 for row in duplicates} == set(range(10))
    assert 120 < sum(row.shard is not None for row in duplicates) < 180


@pytest.mark.parametrize("salt_rows", [4, frames.SALT_ROWS])
def test_mix_upsamples_whole_rows_and_shuffles_within_shards(
    spark, monkeypatch, salt_rows
):
    monkeypatch.setattr(frames, "SALT_ROWS", salt_rows)
    rows = [*ROWS[-60:], (3000, "long " * 100_000, "z")]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS))
    mixed = mix_sources(
        docs, MixConfig([1], budget=2, max_epochs=2, block_words=32, min_shards=2)
    ).collect()
    assert row_multiset([row[:3] for row in mixed]) == row_multiset(
        [row for row in rows if split_words(row[1])] * 2
    )
    assert {(row.row_key, row.place, row.size) for row in mixed} == {("extra",) * 3}
    assert [(row.shard, row.sort_key) for row in mixed] == sorted(
        {(row.shard, row.sort_key) for row in mixed}
    )


def test_split_quotas_allocates_each_quota_exactly_and_proportionally(spark):
    quotas = [3_000_000, 0, 1, 500_000, 77]
    allocations = split_quotas(
        table(spark, list(enumerate(quotas)), "kind int, quota long"), 70, seed=1
    ).collect()
    end_offsets, shard_totals = Counter(), Counter()
    for kind, shard, start_offset, count in sorted(allocations):
        assert start_offset == end_offsets[kind]
        end_offsets[kind] += count
        shard_totals[shard] += count
        assert abs(count - quotas[kind] / 70) < 6 * math.sqrt(quotas[kind] / 70) + 1
    assert [end_offsets[kind] for kind in range(5)] == quotas
    assert (
        len(shard_totals) == 70
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [5, 3, 2], 8000
    sample_col = sample_multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(4).cast("long"), col("id")
    )
    outcomes = (
        spark.range(trials, numPartitions=1).groupBy(sample_col).count().collect()
    )
    assert len(outcomes) == 11
    for sample, observed in outcomes:
        expected = trials * math.prod(map(math.comb, counts, sample)) / math.comb(10, 4)
        assert sum(sample) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


def test_blocks_are_permuted(spark):
    indices_df = table(
        spark,
        [(size, n) for size in (1, 2, 7, 100) for n in range(size)],
        "size long, n long",
    )
    permutations = defaultdict(list)
    for size, position in indices_df.select(
        "size", permute_index(col("n"), col("size"), lit(0))
    ).collect():
        permutations[size].append(position)
    assert all(
        sorted(positions) == list(range(size))
        for size, positions in permutations.items()
    )
    assert sum(position == n for n, position in enumerate(permutations[100])) < 8


@pytest.mark.parametrize(
    "settings", [{"weights": []}, {"weights": [-1]}, {"weights": [1], "max_epochs": 0}]
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
