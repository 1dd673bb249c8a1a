"""A k-nearest-neighbours (kNN) classifier for text quality.

Texts are converted to hashed TF-IDF vectors and projected into a latent semantic space, obtained by truncated SVD of
the labelled examples. The labelled vectors are broadcast. Each task compares blocks of its texts with all of them
and scores each text by a vote of its nearest neighbours, weighted by cosine similarity.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tableferry.llm.batches import (
    BroadcastModel,
    TokenizedTexts,
    hash_strings,
    apply_text_udf,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_lists,
    split_words,
    split_text_batches,
    l2_normalize_rows,
    unpack_bytes,
)
from tableferry.llm.frames import bounded_sample, column, sanitize_text, expand_struct

_WORD_TERMS = 1024
_SHAPE_TERMS = 496
_RECURRENCE_TERMS = 16
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS
_MAX_BLOCK_ELEMENTS = 1 << 19
_TIE_TOLERANCE = 1e-9


def count_terms(texts: pa.Array) -> np.ndarray:
    """Build the document-term matrix. Each word adds three terms: its lowercase form, shape and repeat distance."""
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    word_hashes = (hash_strings(pc.utf8_lower(words.spellings)) % _WORD_TERMS).astype(
        np.int64
    )
    terms = (
        word_hashes[words.codes],
        _WORD_TERMS + _hash_word_shapes(words.spellings)[words.codes],
        _WORD_TERMS + _SHAPE_TERMS + _bucket_repeat_distances(words, text_indices),
    )
    flat_indices = np.concatenate([text_indices * NUM_TERMS + term for term in terms])
    return np.bincount(flat_indices, minlength=len(texts) * NUM_TERMS).reshape(
        len(texts), NUM_TERMS
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape: its casing and the character classes of its first and last bytes."""
    char_classes = np.array(
        list(
            re.sub(rb"\d", b"0", re.sub(rb"[A-Za-z\x80-\xff]", b"a", bytes(range(256))))
        )
    )
    data, offsets = unpack_bytes(words)
    is_lower, is_title = (
        check(words).to_numpy(zero_copy_only=False)
        for check in (pc.utf8_is_lower, pc.utf8_is_title)
    )
    shapes = (
        char_classes[data[offsets[:-1]]] << 10
        | char_classes[data[offsets[1:] - 1]] << 2
        | is_lower * 2
        | is_title
    )
    return (mix64(shapes.astype(np.uint64)) % _SHAPE_TERMS).astype(np.int64)


def _bucket_repeat_distances(
    words: TokenizedTexts, text_indices: np.ndarray
) -> np.ndarray:
    """Return 0 for a word's first occurrence in a text, else 1 + floor(log2(distance to its previous occurrence))."""
    sorted_keys = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    codes = sorted_keys >> 32
    positions = sorted_keys & 0xFFFFFFFF
    is_repeat = (np.diff(codes) == 0) & (np.diff(text_indices[positions]) == 0)
    buckets = np.zeros(len(positions), np.int64)
    buckets[positions[1:][is_repeat]] = np.minimum(
        np.frexp(np.diff(positions)[is_repeat])[1], _RECURRENCE_TERMS - 1
    )
    return buckets


@dataclass(frozen=True)
class QualityModel:
    """A fitted kNN quality classifier.

    ``projection`` maps square-root term counts to the latent space. ``vectors`` and ``labels`` hold the training
    examples' embeddings and labels.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @property
    def prior(self) -> float:
        """The fraction of positive examples. Defaults to 1 if there are no examples, so that every text passes."""
        return float(self.labels.mean()) if len(self.labels) else 1.0

    def embed(self, texts: pa.Array) -> np.ndarray:
        return l2_normalize_rows(np.sqrt(count_terms(texts)) @ self.projection)

    def score(self, texts: pa.Array) -> pa.Array:
        scores = np.full(len(texts), self.prior)
        if len(self.labels):
            embeddings = self.embed(texts)
            block_size = max(1, _MAX_BLOCK_ELEMENTS // len(self.labels))
            for start in range(0, len(texts), block_size):
                scores[start : start + block_size] = self._vote(
                    embeddings[start : start + block_size] @ self.vectors.T
                )
        return pa.array(scores.round(9))

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        kth = -min(self.neighbours, len(self.labels))
        min_cosines = np.maximum(
            np.partition(cosines, kth, axis=1)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(cosines >= min_cosines[:, None]), len(self.labels)
        )
        weights = cosines[rows, neighbours]
        positive, total = (
            np.bincount(rows, votes, len(cosines))
            for votes in (weights * self.labels[neighbours], weights)
        )
        return np.divide(
            positive, total, out=np.full(len(cosines), self.prior), where=total > 0
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 8192,
    rank: int = 48,
    neighbours: int = 15,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on at most ``max_examples`` documents labelled 0 or 1, sampled uniformly by id hash.

    This limits the model to ``(max_examples + NUM_TERMS) * rank`` values. Other labels, null ids and labels with no
    matching document are ignored. Labels and documents are deduplicated, and an id with both labels contributes an
    example to each class.
    """
    texts = docs.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labels_df = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("double").alias("label"),
    )
    labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .join(texts, "id", "left_semi")
        .distinct()
    )
    examples = texts.join(
        broadcast(bounded_sample(labels_df, max_examples, seed)), "id"
    )
    examples = examples.select(
        xxhash64("id", "label", "text").alias("draw"), "label", "text"
    )
    term_counts = examples.mapInArrow(
        _iter_sparse_term_counts,
        "draw long, label double, terms array<short>, counts array<int>",
    )
    sample = (
        term_counts.dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )

    terms = pc.list_flatten(sample["terms"]).to_numpy()
    rows = offsets_to_parent_indices(
        lengths_to_offsets(pc.list_value_length(sample["terms"]).to_numpy())
    )
    idf = 1 + np.log((1 + len(sample)) / (1 + np.bincount(terms, minlength=NUM_TERMS)))
    weights = np.sqrt(pc.list_flatten(sample["counts"]).to_numpy()) * idf[terms]
    tfidf = np.zeros((len(sample), NUM_TERMS), np.float32)
    tfidf[rows, terms] = weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    basis = _compute_top_singular_vectors(tfidf, rank, seed)
    vectors = l2_normalize_rows((tfidf @ basis).astype(np.float64))
    return QualityModel(
        idf[:, None] * basis, vectors, sample["label"].to_numpy(), neighbours
    )


def _iter_sparse_term_counts(batches):
    for batch in split_text_batches(batches):
        counts = count_terms(batch["text"])
        rows, terms = np.nonzero(counts)
        offsets = lengths_to_offsets(np.count_nonzero(counts, axis=1))
        flat_values = {
            "terms": terms.astype(np.int16),
            "counts": counts[rows, terms].astype(np.int32),
        }
        fields = {
            name: pack_lists(values, offsets) for name, values in flat_values.items()
        }
        yield pa.record_batch(
            {"draw": batch["draw"], "label": batch["label"], **fields}
        )


def _compute_top_singular_vectors(
    matrix: np.ndarray, rank: int, seed: int
) -> np.ndarray:
    """Compute the top right singular vectors by randomized subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], rank + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    _, singular_values, right_vectors = np.linalg.svd(
        matrix @ basis, full_matrices=False
    )
    return basis @ right_vectors[singular_values > 1e-4][:rank].T


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add ``score`` (weighted fraction of positive neighbours) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the row's full text. All examples tied with the k-th neighbour are included. A text
    with no similar examples, such as a null or empty one, gets the model's prior. No shuffle is required.
    """
    scored = expand_struct(
        docs, struct(_compute_quality_score(docs, model, text_column).alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, without adding columns."""
    return docs.filter(_compute_quality_score(docs, model, text_column) >= threshold)


def _compute_quality_score(
    docs: DataFrame, model: QualityModel, text_column: str
) -> Column:
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    return apply_text_udf(text_column, lambda: broadcast_model.load().score, "double")
