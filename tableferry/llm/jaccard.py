"""Jaccard similarity self-join on word n-grams, with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Deduplicate identical texts and keep one MinHash signature per distinct text.
2. Treat texts that share an LSH band as candidates. Large buckets are split into blocks, and each pair of blocks
   forms a tile of bounded size, so no bucket has to be truncated.
3. Compare candidate signatures incrementally within each tile. A pair is pruned once the posterior probability
   that it meets the threshold falls below the tolerance.
4. Fetch only the texts that remain in a candidate pair, and verify those pairs on their full shingle sets.

Pairs never leave a task. Each task emits only a link count and one edge per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tableferry.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    iter_weighted_spans,
    split_text_batches,
    unpack_bytes,
)
from tableferry.llm.components import connected_components, find_local_roots
from tableferry.llm.frames import (
    column,
    fingerprint,
    is_broadcastable,
    join_skewed,
    row_fingerprint,
    make_unique_column_name,
    materialize,
    sanitize_text,
)
from tableferry.llm.minhash import (
    MinHashLSH,
    exact_jaccard,
    is_first_shared_band,
    prune_candidate_pairs,
)

BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 19
_PAIR_BATCH_SIZE = 1 << 18
_TILE_KEYS = ["bucket", "band", "low_block", "high_block"]


def jaccard_join(
    docs: DataFrame,
    lsh: MinHashLSH = MinHashLSH(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows whose full text meets the similarity threshold, including exact duplicates.
    ``class_id`` is the minimum id in the row's connected component. Null texts and texts without words have no links.
    Repeated rows count as duplicates of each other; ids may be null or non-unique. Empty input gives an empty result.
    """
    texts_df = _fingerprint_texts(docs, id_column, text_column)
    clustered_df = join_skewed(
        texts_df,
        _cluster_duplicate_texts(texts_df, lsh),
        "fingerprint",
        "copies",
        "left",
    )
    return clustered_df.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    lsh: MinHashLSH = MinHashLSH(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` cluster (nulls last, ties broken by row hash)."""
    clusters_df = _cluster_duplicate_texts(
        _fingerprint_texts(docs, id_column, text_column), lsh
    ).drop("n_links")
    join_key, root_col, class_col = (
        make_unique_column_name(docs, name)
        for name in ("fingerprint", "root", "class_id")
    )
    clusters_df = clusters_df.withColumnsRenamed(
        {"fingerprint": join_key, "root": root_col, "class_id": class_col}
    )
    keyed_df = docs.withColumn(join_key, fingerprint(sanitize_text(text_column)))
    min_id_df = join_skewed(keyed_df, clusters_df, join_key, "copies").filter(
        column(id_column).eqNullSafe(col(class_col))
    )
    canonical_row = min_by(struct(*map(column, docs.columns)), row_fingerprint(docs))
    canonical_df = (
        min_id_df.groupBy(root_col).agg(canonical_row.alias("kept")).select("kept.*")
    )
    return (
        join_skewed(keyed_df, clusters_df, join_key, "copies", "left_anti")
        .drop(join_key)
        .union(canonical_df)
    )


def find_similar_pairs(
    docs: DataFrame,
    lsh: MinHashLSH = MinHashLSH(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per similar pair of distinct texts: ``left_id``, ``right_id`` and their exact ``jaccard``.

    Each text is identified by its minimum id. The result lists the links that ``jaccard_join`` only counts and grows
    with their number, so it is intended for inspecting a corpus rather than deduplicating it.
    """
    texts_df = _fingerprint_texts(docs, id_column, text_column)
    signatures_df = _compute_distinct_signatures(texts_df, lsh)

    def emit_pairs(batches):
        for tiles, left, right, jaccard in _iter_verified_pairs(batches, lsh):
            nodes = tiles["node"].to_numpy()
            yield pa.record_batch(
                {"one": nodes[left], "other": nodes[right], "jaccard": jaccard}
            )

    pairs_df = _prune_candidate_tiles(texts_df, signatures_df, lsh).mapInArrow(
        emit_pairs, "one long, other long, jaccard double"
    )
    for side in ("one", "other"):
        pairs_df = pairs_df.join(
            signatures_df.select(
                col("node").alias(side), col("doc_id").alias(f"{side}_id")
            ),
            side,
        )
    id_cols = ("one_id", "other_id")
    return pairs_df.select(
        least(*id_cols).alias("left_id"),
        greatest(*id_cols).alias("right_id"),
        "jaccard",
    )


def _fingerprint_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts_df = docs.select(
        column(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    return texts_df.withColumn("fingerprint", fingerprint(col("text")))


def _compute_distinct_signatures(texts_df: DataFrame, lsh: MinHashLSH) -> DataFrame:
    """Return ``node``, minimum ``doc_id``, ``copies``, ``size`` and ``signature`` per distinct text that has words."""

    def compute_signatures(batches):
        for batch in split_text_batches(batches):
            shingles, offsets = lsh.shingles(batch["text"])
            sizes = np.diff(offsets)
            signatures = lsh.signatures(shingles, offsets[:-1][sizes > 0])
            packed = pack_bytes(
                signatures, np.arange(len(signatures) + 1) * lsh.hashes
            ).cast(pa.binary())
            non_empty = (
                batch.drop_columns("text")
                .append_column("size", pa.array(sizes))
                .filter(pa.array(sizes > 0))
            )
            yield non_empty.append_column("signature", packed)

    template_df = texts_df.drop("text").withColumns(
        {"size": lit(None).cast("long"), "signature": lit(None).cast("binary")}
    )
    grouped = texts_df.mapInArrow(compute_signatures, template_df.schema).groupBy(
        "fingerprint"
    )
    grouped = grouped.agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("size").alias("size"),
        first("signature").alias("signature"),
    )
    return materialize(grouped.withColumn("node", monotonically_increasing_id()))


def _build_candidate_tiles(signatures_df: DataFrame, lsh: MinHashLSH) -> DataFrame:
    """Return one row per text and tile. Signatures are joined only after singleton buckets are dropped."""
    band_size = lsh.band_size
    buckets = [
        xxhash64(lit(n), substring("signature", 1 + n * band_size, band_size))
        for n in range(lsh.bands)
    ]
    bands_df = signatures_df.select(
        "node", "size", posexplode(array(*buckets)).alias("band", "bucket")
    )
    num_blocks = ceil(
        greatest(count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)
    )
    buckets_df = bands_df.groupBy("bucket").agg(
        count("*").alias("texts"), num_blocks.alias("needed")
    )
    buckets_df = materialize(
        buckets_df.filter("texts > 1").select(
            "bucket", "texts", least("texts", "needed").alias("blocks")
        )
    )
    members_df = join_skewed(bands_df, buckets_df, "bucket", "texts")
    members_df = members_df.join(
        signatures_df.select("node", "fingerprint", "copies", "signature"), "node"
    )
    members_df = members_df.withColumn("block", pmod("fingerprint.low", "blocks"))
    members_df = members_df.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    block_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return members_df.withColumns(block_cols).drop("blocks", "partner")


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")


def _prune_candidate_tiles(
    texts_df: DataFrame, signatures_df: DataFrame, lsh: MinHashLSH
) -> DataFrame:
    """Return the tile rows that remain in a candidate pair after pruning, joined with their text."""
    schedule = lsh.looks()

    def filter_paired_rows(batches):
        for tiles in _rebatch_by_tile(batches):
            is_paired = np.zeros(len(tiles), bool)
            is_paired[np.concatenate(_find_candidate_pairs(tiles, lsh, schedule))] = (
                True
            )
            yield tiles.filter(pa.array(is_paired))

    candidates_df = _build_candidate_tiles(signatures_df, lsh)
    pruned_df = materialize(
        _repartition_by_tile(candidates_df).mapInArrow(
            filter_paired_rows, candidates_df.schema
        )
    )
    fingerprints_df = materialize(pruned_df.select("fingerprint").distinct())
    if is_broadcastable(fingerprints_df):
        texts_df = texts_df.join(broadcast(fingerprints_df), "fingerprint", "left_semi")
    # Map-side deduplication before the first shuffle keeps a heavily duplicated text from becoming a hot key.
    distinct_texts_df = texts_df.select("fingerprint", "text").dropDuplicates(
        ["fingerprint"]
    )
    return _repartition_by_tile(
        pruned_df.join(distinct_texts_df, "fingerprint").drop("fingerprint")
    )


def _cluster_duplicate_texts(texts_df: DataFrame, lsh: MinHashLSH) -> DataFrame:
    """Cluster the texts that have an exact or near duplicate.

    Returns ``fingerprint``, ``copies``, ``root``, ``class_id`` and ``n_links`` for each such text.
    """

    def count_links(batches):
        for tiles, left, right, _ in _iter_verified_pairs(batches, lsh):
            nodes, node_indices = np.unique(
                tiles["node"].to_numpy(), return_inverse=True
            )
            copies = tiles["copies"].to_numpy()
            src = node_indices[left]
            dst = node_indices[right]
            links = np.bincount(src, copies[right], len(nodes)) + np.bincount(
                dst, copies[left], len(nodes)
            )
            roots = nodes[find_local_roots(len(nodes), src, dst)]
            yield pa.record_batch(
                {"node": nodes, "other": roots, "links": links.astype(np.int64)}
            ).filter(links > 0)

    signatures_df = _compute_distinct_signatures(texts_df, lsh)
    tiles_df = _prune_candidate_tiles(texts_df, signatures_df, lsh)
    edges_df = materialize(
        tiles_df.mapInArrow(count_links, "node long, other long, links long")
    )
    linked_df = signatures_df.join(
        edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    linked_df = linked_df.withColumn(
        "n_links", coalesce("links", lit(0)) + col("copies") - 1
    ).filter("n_links > 0")
    linked_df = linked_df.join(connected_components(edges_df), "node", "left")
    root = coalesce("root", "node").alias("root")
    linked_df = materialize(
        linked_df.select("fingerprint", "doc_id", "copies", "n_links", root)
    )
    clusters_df = materialize(
        linked_df.groupBy("root").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("texts")
        )
    )
    return materialize(
        join_skewed(linked_df.drop("doc_id"), clusters_df, "root", "texts")
    )


def _find_tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
    keys = [rows[name].to_numpy() for name in _TILE_KEYS]
    is_boundary = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(rows)]])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries: one large tile per batch, or several small ones of similar total cost."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = _find_tile_offsets(rows)[:-1]
        tile_costs = np.diff(offsets) ** 2 + np.diff(
            lengths_to_offsets(rows["size"].to_numpy())[offsets]
        )
        for start, stop in iter_weighted_spans(tile_costs, 2 * BLOCK_SHINGLES):
            yield rows[offsets[start] : offsets[stop]]
        remainder = rows[offsets[-1] :]
    if remainder is not None:
        yield remainder


def _find_candidate_pairs(
    tiles: pa.RecordBatch, lsh: MinHashLSH, schedule: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs that pass pruning, sorted by left index."""
    signatures = unpack_bytes(tiles["signature"])[0].reshape(len(tiles), lsh.hashes)
    band, block, low, high = (
        tiles[name].to_numpy() for name in ("band", "block", "low_block", "high_block")
    )
    offsets = _find_tile_offsets(tiles)
    rows = np.arange(len(tiles))
    band_keys = lsh.band_keys(signatures)
    # In a single-block tile, pair each row with all later rows. Otherwise, cross join the low and high blocks.
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    high_block_sizes = np.repeat(
        np.diff(lengths_to_offsets(block == high)[offsets]), np.diff(offsets)
    )
    pair_counts = np.where(
        low == high, tile_ends - rows - 1, np.where(block == low, high_block_sizes, 0)
    )
    candidates = []
    for start, stop in iter_weighted_spans(pair_counts, _PAIR_BATCH_SIZE):
        counts = pair_counts[start:stop]
        left = np.repeat(rows[start:stop], counts)
        right = concat_ranges(tile_ends[start:stop] - counts, counts)
        is_first_band = is_first_shared_band(band, band_keys, left, right)
        candidates.append(
            prune_candidate_pairs(
                signatures, left[is_first_band], right[is_first_band], schedule
            )
        )
    return tuple(np.concatenate(side) for side in zip(*candidates))


def _iter_verified_pairs(
    batches: Iterator[pa.RecordBatch], lsh: MinHashLSH
) -> Iterator[tuple]:
    """Yield each batch of complete tiles with the left indices, right indices and exact similarities of its links."""
    schedule = lsh.looks()
    for tiles in _rebatch_by_tile(batches):
        left, right = _find_candidate_pairs(tiles, lsh, schedule)
        shingles, text_offsets = lsh.shingles(tiles["text"])
        tile_offsets = _find_tile_offsets(tiles)
        jaccard = np.zeros(len(left))
        pair_offsets = np.searchsorted(left, tile_offsets)
        for start, stop, pairs in zip(
            tile_offsets, tile_offsets[1:], map(slice, pair_offsets, pair_offsets[1:])
        ):
            tile_shingles = (
                shingles[text_offsets[start] : text_offsets[stop]],
                text_offsets[start : stop + 1] - text_offsets[start],
            )
            jaccard[pairs] = exact_jaccard(
                *tile_shingles, left[pairs] - start, right[pairs] - start
            )
        is_similar = jaccard >= lsh.threshold
        yield tiles, left[is_similar], right[is_similar], jaccard[is_similar]
