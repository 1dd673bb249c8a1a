"""Arrow and numpy helpers for processing batches inside Spark tasks.

Nested lists are stored flat, with ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tableferry.llm.frames import sanitize_text

SLICE_BYTES = 1 << 21
_ROW_BYTES = 1 << 10


class BroadcastModel:
    """A model of bounded size that is broadcast once to each executor."""

    def __init__(self, spark: SparkSession, model: object):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def load(self):
        return pickle.loads(self._broadcast.value)


def apply_text_udf(
    text_column: str,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to a text column.

    Each task calls ``make_transform`` once and applies the returned function to small batches of whole texts.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for start, stop in iter_text_spans(texts, max_bytes):
                yield transform(texts[start:stop])

    udf = arrow_udf(apply, result_type)
    # Mark as nondeterministic so the optimizer does not repeat the call in every filter and projection that uses it.
    return udf.asNondeterministic()(sanitize_text(text_column))


def iter_weighted_spans(
    weights: np.ndarray, max_weight: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with total weight at most ``max_weight``. An oversized item gets its own range."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield start, stop
        start = stop


def iter_text_spans(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield index ranges of whole texts, bounded in both byte size and row count."""
    return iter_weighted_spans(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes
    )


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for start, stop in iter_text_spans(batch["text"], max_bytes):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: distinct ``spellings``, each word's index into them, and each text's offsets."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace (space, and tab through carriage return)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )
    words = lists.flatten().dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that are reproducible across machines and numpy versions."""
    return mix64(
        mix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed % 2**64)
    )


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]
