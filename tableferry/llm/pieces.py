"""SentencePiece encoding and decoding for BPE vocabularies.

The encoder keeps a priority queue of adjacent symbol pairs, ordered by the score of the merged piece, and merges the
best pair until none remain. A merge cannot span two characters that are never adjacent in any piece, so texts are
split at those boundaries without affecting the result, and each task runs the merge loop once per distinct segment.

In every Arrow batch, all newly encoded segments and a sample of full texts are validated against the sentencepiece
library.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tableferry.llm.batches import (
    SLICE_BYTES,
    BroadcastModel,
    apply_text_udf,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    iter_weighted_spans,
    unpack_bytes,
)
from tableferry.llm.frames import column, expand_struct
from tableferry.llm.vocabularies import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
_MAX_CACHE_BYTES = 1 << 26
_CACHE_ENTRY_BYTES = 150
_PAIR_SLOT_BITS = 22


class TokenizerMismatchError(RuntimeError):
    """Raised when this module's output differs from the sentencepiece library's."""


class TokenIdCache:
    """Memory-bounded cache of the token ids of short strings."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._ids: dict[str, bytes] = {}
        self._bytes = 0

    def expand(
        self, strings: list[str], codes: np.ndarray | pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``strings[code]`` for each code, and their offsets."""
        if self._bytes > _MAX_CACHE_BYTES:
            self._ids, self._bytes = {}, 0
        cache = self._ids
        encoded = list(map(cache.get, strings))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            misses, self._encode([strings[index] for index in misses])
        ):
            cache[strings[index]] = encoded[index] = array("i", ids).tobytes()
            self._bytes += _CACHE_ENTRY_BYTES + 8 * len(ids)
        data, offsets = unpack_bytes(pa.array(encoded, pa.large_binary()).take(codes))
        return data.view(np.int32), offsets >> 2


class SentencePieceCodec:
    """Codec that supports only BPE models with byte fallback and no normalization other than whitespace escaping."""

    def __init__(self, model: bytes, check_every: int = 64):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        _check_model_supported(proto)
        piece_types = proto.SentencePiece
        self._check_every = check_every
        self._prefixed = proto.normalizer_spec.add_dummy_prefix
        self._library = SentencePieceProcessor(model_proto=model)
        proto.normalizer_spec.add_dummy_prefix = False
        self._segment_library = SentencePieceProcessor(
            model_proto=proto.SerializeToString()
        )

        self._ids = {}
        self._costs = {}
        self._byte_ids = {}
        surfaces = []
        for token_id, entry in enumerate(proto.pieces):
            if entry.type == piece_types.NORMAL:
                piece = entry.piece.replace(_SPACE_MARKER, " ")
                self._ids[piece], self._costs[piece] = token_id, -entry.score
                surfaces.append(piece.encode())
            elif entry.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(entry.piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            else:
                surfaces.append(
                    proto.trainer_spec.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array(
            [entry.type == piece_types.CONTROL for entry in proto.pieces]
        )
        self._opens_word = np.array(
            [entry.piece.startswith(_SPACE_MARKER) for entry in proto.pieces]
        )
        bigrams = "".join(
            piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)
        )
        self._joinable = np.zeros(1 << _PAIR_SLOT_BITS, bool)
        self._joinable[_hash_char_bigrams(bigrams)[::2]] = True
        self._cache = TokenIdCache(self._encode_segments)

    def merge(self, segment: str) -> list[int]:
        """Apply BPE merges to normalized text and return its token ids. Score ties go to the leftmost pair."""
        get_cost, length = self._costs.get, len(segment)
        # Symbols are identified by start offset. ends[start] is the end offset, or -1 once merged into its predecessor.
        ends = list(range(1, length + 1))
        previous = list(range(-1, length))
        heap = [
            (cost, i, i + 1, i + 2)
            for i in range(length - 1)
            if (cost := get_cost(segment[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, right, end = heappop(heap)
            if ends[left] != right or ends[right] != end:
                continue
            ends[left], ends[right], previous[end] = end, -1, left
            if left and (cost := get_cost(segment[previous[left] : end])) is not None:
                heappush(heap, (cost, previous[left], left, end))
            if (
                end < length
                and (cost := get_cost(segment[left : ends[end]])) is not None
            ):
                heappush(heap, (cost, left, end, ends[end]))
        ids, start = [], 0
        while start < length:
            symbol, start = segment[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def encode(
        self, texts: pa.Array, *, add_bos: bool = False, add_eos: bool = False
    ) -> pa.ListArray:
        segments, segment_offsets = self._cut(self._normalize(texts))
        ids, offsets = self._cache.expand(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist(),
            segments.indices,
        )
        offsets = offsets[segment_offsets]
        for row in range(0, len(texts), self._check_every):
            _check_matches_reference(
                ids[offsets[row] : offsets[row + 1]].tolist(),
                self._library.encode(texts[row].as_py()),
            )
        shift = np.arange(len(offsets))
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self._library.bos_id())
            offsets = offsets + shift
        if add_eos:
            ids = np.insert(ids, offsets[1:], self._library.eos_id())
            offsets = offsets + shift
        return pack_lists(ids, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
            )
        data, byte_offsets = unpack_bytes(self._surfaces.take(ids))
        codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))
        texts = []
        for row, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:])):
            texts.append(
                self._text_of(ids[start:stop], data, byte_offsets[start : stop + 1])
            )
            if row % self._check_every == 0 and stop > start:
                _check_matches_reference(
                    texts[-1], self._library.decode(ids[start:stop].tolist())
                )
        return pa.array(texts, pa.string())

    def _text_of(
        self, ids: np.ndarray, data: np.ndarray, byte_offsets: np.ndarray
    ) -> str:
        """Decode one token sequence. Control tokens emit no text but do terminate a byte-fallback character."""
        is_control = self._is_control[ids]
        boundaries = [byte_offsets[0], *byte_offsets[:-1][is_control], byte_offsets[-1]]
        text = "".join(
            str(data[a:b].data, "utf-8", "replace_each_byte")
            for a, b in zip(boundaries, boundaries[1:])
        )
        return (
            text[1:]
            if text and self._prefixed and self._opens_word[ids[is_control.argmin()]]
            else text
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        """Add the dummy prefix if enabled and replace space markers with spaces.

        The model treats the two as equivalent, so both texts and pieces use plain spaces.
        """
        if self._prefixed:
            texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                pc.binary_replace_slice(texts, 0, 0, " "),
            )
        return pc.replace_substring(texts, _SPACE_MARKER, " ")

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the texts and return the dictionary-encoded segments and each text's offset into them."""
        data, offsets = unpack_bytes(texts)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[character_starts[1:]] = ~self._joinable[
            _hash_char_bigrams(str(data.data, "utf-8"))
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_bytes(data, boundaries).view(
            pa.large_string()
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        encoded = [self.merge(segment) for segment in segments]
        _check_matches_reference(
            encoded, self._segment_library.encode(segments, num_threads=1)
        )
        return encoded


def _hash_char_bigrams(text: str) -> np.ndarray:
    """Hash each character bigram. A collision only skips a segment boundary and does not affect the token ids."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points[:-1] * np.uint32(2053) + code_points[1:]) & np.uint32(
        (1 << _PAIR_SLOT_BITS) - 1
    )


def _check_matches_reference(actual: object, expected: object) -> None:
    if actual != expected:
        raise TokenizerMismatchError(
            "the sentencepiece library gives another result for this model"
        )


def _check_model_supported(proto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = proto.SentencePiece
    checks = {
        "is not of merge type": trainer.model_type != trainer.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "normalizes characters": normalizer.precompiled_charsmap
        or proto.denormalizer_spec.precompiled_charsmap,
        "drops or moves blanks": normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "does not escape blanks": not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in proto.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"unsupported SentencePiece model: it {' and '.join(errors)}")


def _broadcast_model(spark: SparkSession, path: str | None) -> BroadcastModel:
    model = read_vocabulary(spark, path, DEFAULT_MODEL)
    _check_model_supported(sentencepiece_model_pb2.ModelProto.FromString(model))
    return BroadcastModel(spark, model)


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    text_column: str = "text",
    add_bos: bool = False,
    add_eos: bool = True,
    decode: bool = False,
    check_every: int = 64,
) -> DataFrame:
    """Add the token ``ids`` of each row's full text and, if ``decode`` is true, the round-tripped ``decoded`` text.

    Null text is encoded as empty text, yielding only the requested BOS and EOS ids. Rows are processed independently
    with no shuffle, so duplicates are preserved and empty input produces empty output. Every segment and one full
    text per ``check_every`` rows are validated against the sentencepiece library; a mismatch fails the job with
    ``TokenizerMismatchError``.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def make_encoder():
        codec = SentencePieceCodec(model.load(), check_every)

        def encode(texts):
            fields = {"ids": codec.encode(texts, add_bos=add_bos, add_eos=add_eos)}
            if decode:
                fields["decoded"] = codec.decode(fields["ids"])
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return encode

    return expand_struct(
        docs,
        apply_text_udf(
            text_column,
            make_encoder,
            "ids array<int>" + (", decoded string" if decode else ""),
        ),
    )


def decode_ids(
    df: DataFrame,
    model_path: str | None = None,
    *,
    ids_column: str = "ids",
    check_every: int = 64,
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` text column.

    A null or empty list decodes to an empty string. Null ids are skipped, out-of-vocabulary ids decode as the unknown
    piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _broadcast_model(df.sparkSession, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = SentencePieceCodec(model.load(), check_every)
        for id_lists in batches:
            for start, stop in iter_weighted_spans(
                id_lists.value_lengths().to_numpy(), SLICE_BYTES // 4
            ):
                yield codec.decode(id_lists[start:stop])

    ids = coalesce(array_compact(column(ids_column)), F.array())
    return df.withColumn("decoded", arrow_udf(decode, "string")(ids))
