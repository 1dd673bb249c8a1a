"""Random splits and permutations as Spark SQL expressions. Sampling is hash-based, so retries are deterministic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

_DEVIATIONS = 12
_SWAP_STEPS = 32
_LEVELS_PER_TASK = 6


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return transform(array(value), body)[0]


def _hash_to_uniform(*keys: Column) -> Column:
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn from the population without replacement.

    Uses the Gumbel-max trick: pick the outcome with the largest log-probability plus Gumbel noise. Only outcomes within
    twelve standard deviations of the mean are scanned, as the remaining probability is negligible in double precision.
    """
    success_rate = successes / greatest(population, lit(1))
    mean = draws * success_rate
    radius = _DEVIATIONS * (sqrt(draws * success_rate * (1 - success_rate)) + 1)
    lower = greatest(lit(0), draws + successes - population, floor(mean - radius))
    upper = least(draws, successes, ceil(mean + radius))

    def make_state(
        log_weight: Column, best_score: Column, best_outcome: Column
    ) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            best_score.alias("record"),
            best_outcome.alias("winner"),
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        remaining_failures = population - successes - draws + outcome
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (remaining_failures + 1)
        )
        return _bind_once(
            acc["log_weight"] - log(-log(_hash_to_uniform(key, outcome))),
            lambda score: make_state(
                acc["log_weight"] + log(pmf_ratio),
                greatest(score, acc["record"]),
                when(score > acc["record"], outcome).otherwise(acc["winner"]),
            ),
        )

    return aggregate(
        sequence(lower, upper),
        make_state(lit(0.0), lit(float("-inf")), lower),
        update_state,
    )["winner"]


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, key: Column
) -> Column:
    """Sample per-category counts for ``draws`` items drawn without replacement, one category at a time."""

    def make_state(
        population: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            sampled_counts.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        return _bind_once(
            sample_hypergeometric(
                acc["population"],
                count,
                acc["wanted"],
                xxhash64(key, F.size(acc["taken"])),
            ),
            lambda drawn: make_state(
                acc["population"] - count,
                acc["wanted"] - drawn,
                array_append(acc["taken"], drawn),
            ),
        )

    return aggregate(
        counts,
        make_state(_sum_array(counts), draws, array().cast("array<long>")),
        sample_category,
    )["taken"]


def _sum_array(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``kind``'s ``quota`` across shards, as a uniform shuffle of all items would. Kinds are zero-based.

    The root of a binary tree holds all quotas, and each node samples its left child's counts from its own. Returns
    ``kind``, ``shard``, and the shard's range of items of that kind, as offset ``first`` and length ``count``. The
    ranges are disjoint and cover each quota exactly, and shard totals differ by at most one.
    """
    counts = sort_array(collect_list(struct("kind", "quota")))["quota"]
    nodes = quotas.agg(counts.alias("counts")).select(
        lit(0).alias("shard"),
        lit(num_shards).alias("width"),
        transform("counts", lambda count: count * 0).alias("firsts"),
        "counts",
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _expand_tree_level(nodes, seed)
        if level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(
                min(1 << level, nodes.sparkSession.sparkContext.defaultParallelism),
                "shard",
            )
    leaves = nodes.select(
        "shard", posexplode(arrays_zip("firsts", "counts")).alias("kind", "range")
    )
    leaves = leaves.select(
        "kind",
        "shard",
        col("range.firsts").alias("first"),
        col("range.counts").alias("count"),
    )
    return leaves.filter(col("count") > 0)


def _expand_tree_level(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into its children. A node covers ``width`` shards starting at ``shard``."""
    nodes = nodes.withColumns(
        {"half": shiftright("width", 1), "total": _sum_array(col("counts"))}
    )
    key = xxhash64(lit(seed), "shard", "width")
    draws = expr("total * half div width")
    nodes = nodes.withColumn(
        "drawn", sample_multivariate_hypergeometric(col("counts"), draws, key)
    )
    left = struct(
        "shard", col("half").alias("width"), "firsts", col("drawn").alias("counts")
    )
    right = struct(
        (col("shard") + col("half")).alias("shard"),
        (col("width") - col("half")).alias("width"),
        zip_with("firsts", "drawn", lambda start, drawn: start + drawn).alias("firsts"),
        zip_with("counts", "drawn", lambda count, drawn: count - drawn).alias("counts"),
    )
    return nodes.select(inline(array(left, right))).filter(col("width") > 0)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed permutation of ``[0, size)`` using the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - value, size)
        return when(
            xxhash64(key, step, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return aggregate(lit(list(range(_SWAP_STEPS))), index, swap_or_not)
