"""Shingling, MinHash signatures and Bayesian pruning for the executor side of the Jaccard join."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.batches import (
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    random_uint64,
    concat_ranges,
    split_words,
)

_HASHES_PER_ROUND = 24
_COLLISION_PROBABILITY = 1 / 256
_MAX_MATRIX_ELEMENTS = 1 << 22


@dataclass(frozen=True)
class MinHashLSH:
    """MinHash LSH for finding texts whose ``shingle_words``-gram sets have Jaccard similarity >= ``threshold``.

    A signature stores one byte from each of ``hashes`` MinHash values. A pair is pruned when its posterior probability
    of meeting the threshold falls below ``tolerance``, which also bounds the false negative rate of LSH banding.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 240
    tolerance: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and a shingle needs a word"
            )
        if not self.band_size:
            raise ValueError(
                f"{self.hashes} hashes are too few for this threshold and tolerance"
            )

    @property
    def band_size(self) -> int:
        """The largest band size, up to 8 hashes, whose false negative rate at the threshold is within the tolerance."""
        miss_rates = {
            size: (1 - self.threshold**size) ** (self.hashes // size)
            for size in range(1, 9)
        }
        return max(
            (
                size
                for size, miss_rate in miss_rates.items()
                if miss_rate <= self.tolerance
            ),
            default=0,
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_size

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit shingle hashes, including duplicates, and each text's offset into them.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text that has words, but fewer than
        ``shingle_words``, produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        lengths = np.diff(words.offsets)
        starts = words.offsets + padding * np.arange(len(words.offsets))
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = hash_strings(words.spellings)[
            words.codes
        ]
        shingle_hashes = np.zeros(starts[-1], np.uint64)
        for position, multiplier in enumerate(
            random_uint64(0, self.shingle_words) | np.uint64(1)
        ):
            shingle_hashes += (
                padded[position : position + len(shingle_hashes)] * multiplier
            )
        counts = np.maximum(lengths - padding, lengths > 0)
        return mix64(
            shingle_hashes[concat_ranges(starts[:-1], counts)]
        ), lengths_to_offsets(counts)

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of signature bytes per text. Texts begin at ``starts`` and must have at least one shingle."""
        values = shingles.astype(np.uint32) | np.uint32(1)
        min_hashes = np.empty((self.hashes, len(starts)), np.uint32)
        hashed = np.empty_like(values)
        for row, multiplier in zip(
            min_hashes,
            random_uint64(self.seed, self.hashes).astype(np.uint32) | np.uint32(1),
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=hashed), starts, out=row
            )
        return np.ascontiguousarray(
            mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8)
        )

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return the posterior probability that the similarity meets the threshold, assuming a uniform prior."""
        similarities = (np.arange(4000) + 0.5) / 4000
        match_probs = similarities + (1 - similarities) * _COLLISION_PROBABILITY
        log_likelihood = num_matches * np.log(match_probs) + (
            num_compared - num_matches
        ) * np.log1p(-match_probs)
        likelihood = np.exp(log_likelihood - log_likelihood.max())
        return (
            likelihood[min(math.floor(self.threshold * 4000), 3999) :].sum()
            / likelihood.sum()
        )

    def looks(self) -> list[tuple[slice, int]]:
        """Return the pruning schedule: each round's slice of hashes and the minimum cumulative matches to pass it."""
        schedule, min_matches = [], 0
        for start in range(0, self.hashes, _HASHES_PER_ROUND):
            num_compared = min(start + _HASHES_PER_ROUND, self.hashes)
            while (
                min_matches < num_compared
                and self.posterior(min_matches, num_compared) < self.tolerance
            ):
                min_matches += 1
            schedule.append((slice(start, num_compared), min_matches))
        return schedule

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a (bands, texts) array with each band's signature bytes packed into an integer key."""
        size, bands = self.band_size, self.bands
        keys = np.zeros((len(signatures), bands, 8), np.uint8)
        keys[:, :, :size] = signatures[:, : bands * size].reshape(
            len(signatures), bands, size
        )
        return np.ascontiguousarray(keys.view(np.uint64)[:, :, 0].T)


def is_first_shared_band(
    band: np.ndarray, band_keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether ``band[left]`` is each pair's first shared band, so that a pair is evaluated only once."""
    is_first = np.zeros(len(left), bool)
    pending_pairs = np.arange(len(left))
    for band_index, keys in enumerate(band_keys):
        is_match = keys[left] == keys[right]
        pair_band = band[left]
        is_first[pending_pairs[is_match & (pair_band == band_index)]] = True
        remaining = np.flatnonzero(~is_match & (pair_band > band_index))
        pending_pairs = pending_pairs[remaining]
        left = left[remaining]
        right = right[remaining]
    return is_first


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    schedule: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures round by round, dropping each pair as soon as it has too few matches."""
    matches = np.zeros(len(left), np.int32)
    for hash_slice, min_matches in schedule:
        values = np.ascontiguousarray(signatures[:, hash_slice])
        matches += np.einsum(
            "ij->i",
            (values.take(left, axis=0) == values.take(right, axis=0)).view(np.uint8),
        )
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def exact_jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of pairs within a small set of texts.

    Intersection sizes come from products of the incidence matrix of shared shingles.
    """
    num_texts = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = offsets_to_parent_indices(offsets)[order]
    is_new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_distinct = is_new | np.concatenate(
        [[True], text_indices[1:] != text_indices[:-1]]
    )
    text_indices = text_indices[is_distinct]
    is_new = is_new[is_distinct]
    set_sizes = np.bincount(text_indices, minlength=num_texts)

    is_shared = ~(is_new & np.append(is_new[1:], True))
    text_indices = text_indices[is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1
    num_columns = int(columns.max(initial=-1)) + 1
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // num_texts)
    intersection_sizes = np.zeros(len(left))
    left_stop = left.max() + 1
    right_start = right.min()
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros((num_texts, min(chunk_size, num_columns - start)), np.float32)
        matrix[text_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += (matrix[:left_stop] @ matrix[right_start:].T)[
            left, right - right_start
        ]
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
