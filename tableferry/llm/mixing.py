"""Mix data sources to target weights using only DataFrame functions.

Each source is treated as a shuffled stream of documents, repeated until it reaches its target and split into blocks
of roughly equal word count. The target determines the source's block quota. A multivariate hypergeometric tree splits
the quotas across output shards, each shard takes a disjoint range of every source's permuted blocks, and documents
are shuffled within each shard. Documents are never split, and no text is shuffled until the plan is complete.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tableferry.llm.frames import (
    broadcast_if_small,
    column,
    join_salted,
    number_duplicates,
    row_fingerprint,
    make_unique_column_name,
    materialize,
)
from tableferry.llm.hypergeometric import permute_index, split_quotas

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANGE_BUCKET_BITS = 12
_PLACEMENT_COLUMNS = ("epoch", "shard", "sort_key")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence of weights assigned
    cyclically to the sources in code point order, nulls last. The total word budget is ``budget`` times the corpus
    word count. Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by
    weight. The shard count is at least ``min_shards`` and grows to limit each shard to about ``shard_words`` words.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_words: int = 1 << 26
    min_shards: int = 16
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.budget)
        ):
            raise ValueError(
                "there must be weights, and they and the budget must be finite and not negative"
            )
        if (
            min(self.max_epochs, self.block_words, self.shard_words, self.min_shards)
            < 1
        ):
            raise ValueError(
                "max_epochs, block_words, shard_words and min_shards must be at least 1"
            )

    def weight_of(self, source: Column, source_index: Column) -> Column:
        if not isinstance(self.weights, Mapping):
            return get(
                lit([float(weight) for weight in self.weights]),
                source_index % len(self.weights),
            )
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the sampling plan, with one row for each time a document is sampled.

    Unsampled documents appear once, with null ``epoch`` and ``shard``.

    Columns: ``row_key`` and ``copy`` (together they identify an input row), ``doc_id``, ``source``, ``size`` (in
    words), the source's ``source_size`` and ``target``, ``start`` (word offset in the source's stream), ``epoch``
    (0-based), ``block``, ``shard`` and ``sort_key`` (order within the shard).

    Each source's sampled word count is within half a document of its target. Null is treated as a regular source.
    Null and empty texts have no words and are never sampled. Duplicate rows are separate documents, and ids may be
    null or duplicated. The plan depends only on the rows and the config. Empty input produces an empty plan.
    """
    word_count = regexp_count(
        coalesce(column(text_column).cast("string"), lit("")), lit(_WORD_PATTERN)
    )
    doc_sizes = docs.select(
        row_fingerprint(docs).alias("row_key"),
        column(id_column).alias("doc_id"),
        column(source_column).cast("string").alias("source"),
        word_count.cast("long").alias("size"),
        xxhash64(lit(config.seed), column(id_column), column(text_column)).alias(
            "draw"
        ),
    )
    # Salt the hash with the copy number to spread heavily duplicated rows across the stream and across tasks.
    doc_sizes = materialize(
        number_duplicates(doc_sizes, "copy").withColumn(
            "draw", xxhash64("draw", "copy")
        )
    )
    sources = materialize(_compute_source_targets(doc_sizes, config))
    planned_words = sources.agg(F.sum("target")).first()[0] or 0
    num_shards = max(config.min_shards, math.ceil(planned_words / config.shard_words))

    source_lookup = broadcast_if_small(
        sources.withColumnRenamed("source", "source_name")
    )
    streams = _with_word_offsets(
        doc_sizes.join(source_lookup, col("source").eqNullSafe(col("source_name")))
    )
    # A document's midpoint in the repeated stream determines whether it is sampled and which block it belongs to.
    midpoint = col("start") + shiftright("size", 1)
    num_epochs = ceil(
        try_divide(col("target_words") - midpoint, col("source_size"))
    ).cast("int")
    epochs = when(
        (col("size") > 0) & (num_epochs > 0), sequence(lit(0), num_epochs - 1)
    )
    samples = streams.withColumn("epoch", explode_outer(epochs))
    samples = samples.withColumn(
        "block",
        floor((col("epoch") * col("source_size") + midpoint) / config.block_words),
    )
    # Give unsampled rows distinct negative block numbers to avoid skew on the join key.
    samples = samples.withColumn(
        "number", coalesce("block", -1 - shiftrightunsigned("draw", 2))
    )
    plan = samples.join(
        _assign_blocks_to_shards(sources, num_shards, config.seed),
        ["kind", "number"],
        "left",
    )
    sort_key = xxhash64("draw", "start", "epoch").alias("sort_key")
    doc_columns = [
        "row_key",
        "copy",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
    ]
    return plan.select(*doc_columns, "start", "epoch", "block", "shard", sort_key)


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source, indexed by ``kind``, with its word target and block quota.

    Targets are allocated by water-filling: sources reach their caps in order of cap / weight. For each source,
    assuming all earlier ones are capped gives a words-per-weight level for the rest, and the maximum of these is the
    level at which redistribution ends. The unpartitioned windows run over the per-source aggregate, not documents.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "kind", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    weight = config.weight_of(col("source"), col("kind"))
    cap = col("source_size") * config.max_epochs
    asc_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "kind")
    desc_window = Window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("kind")
    )
    global_window = Window.partitionBy()
    remaining_budget = config.budget * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(asc_window) - cap
    )
    sources = sources.withColumn(
        "level", try_divide(remaining_budget, F.sum(weight).over(desc_window))
    )
    sources = sources.withColumn(
        "target",
        least(cap, weight * coalesce(F.max("level").over(global_window), lit(0.0))),
    )
    sources = sources.withColumn("target_words", F.round("target").cast("long"))
    return sources.withColumn(
        "quota", ceil(col("target_words") / config.block_words)
    ).drop("level")


def _with_word_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add each row's word offset within its source, using hash range buckets to split large sources across tasks."""
    bucket_keys = ["kind", "stretch"]
    doc_sizes = doc_sizes.withColumn(
        "stretch", shiftright("draw", 64 - _RANGE_BUCKET_BITS)
    )
    bucket_totals = doc_sizes.groupBy(bucket_keys).agg(F.sum("size").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("kind").orderBy("stretch")
    ) - col("words")
    window = (
        Window.partitionBy(bucket_keys)
        .orderBy("draw", "row_key", "copy")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = doc_sizes.join(
        bucket_totals.select(*bucket_keys, bucket_offset.alias("before")), bucket_keys
    )
    return joined.withColumn(
        "start", col("before") + F.sum("size").over(window) - col("size")
    )


def _assign_blocks_to_shards(
    sources: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` of every block, keyed by ``kind`` and ``number``."""
    quotas = sources.select("kind", "quota")
    shard_quotas = split_quotas(quotas, num_shards, seed).join(
        broadcast_if_small(quotas), "kind"
    )
    blocks = shard_quotas.withColumn(
        "place", explode(sequence("first", col("first") + col("count") - 1))
    )
    block_number = permute_index(
        col("place"), col("quota"), xxhash64(lit(seed), "kind")
    )
    return blocks.select("kind", block_number.alias("number"), "shard")


def mix_sources(
    docs: DataFrame, config: MixConfig, *, placement: bool = True, **columns: str
) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, including repeats, sorted by shard and shuffled within each shard.

    If ``placement`` is true, also add the ``epoch``, ``shard`` and ``sort_key`` columns.
    """
    join_key = make_unique_column_name(docs, "row_key")
    placement_column = make_unique_column_name(docs, "place")
    plan = plan_mix(docs, config, **columns).dropna(subset="shard")
    plan = materialize(
        plan.select(
            col("row_key").alias(join_key),
            struct(*_PLACEMENT_COLUMNS).alias(placement_column),
        )
    )
    mixed = join_salted(
        docs.withColumn(join_key, row_fingerprint(docs)).dropDuplicates([join_key]),
        plan,
        join_key,
    )
    sort_columns = [col(placement_column)["shard"], col(placement_column)["sort_key"]]
    mixed = (
        mixed.drop(join_key)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    return mixed.withColumns(
        {name: col(placement_column)[name] for name in _PLACEMENT_COLUMNS if placement}
    ).drop(placement_column)
