"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram is encoded by binding its letters: each vector is
rotated by the letter's position and the results are multiplied element-wise. A text's profile bundles (sums) its
n-gram vectors, and a language's prototype bundles all of its training texts. The predicted language is the one
whose prototype has the highest cosine similarity to the text's profile.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from tableferry.llm.batches import (
    BroadcastModel,
    apply_text_udf,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    random_uint64,
    iter_weighted_spans,
    split_text_batches,
    l2_normalize_rows,
)
from tableferry.llm.frames import column, sanitize_text, expand_struct

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
_SEPARATOR_CODE = ord(" ")
_COMMON_NGRAMS = 2048


@dataclass(frozen=True)
class ProfileConfig:
    """Profile settings: vector dimensions (a multiple of 64), n-gram order (1 to 3) and random seed."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64 or not 1 <= self.order <= 3:
            raise ValueError(
                "dimensions must be a multiple of 64, and order from 1 to 3"
            )

    @property
    def chance_cosine(self) -> float:
        """Three standard deviations of the cosine similarity between profiles that have no n-gram in common."""
        return 3 / self.dimensions**0.5

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one bit vector per letter. A set bit encodes -1, so multiplication reduces to XOR."""
        words = mix64(
            mix64(code_points.astype(np.uint64))[:, None]
            + random_uint64(self.seed, self.dimensions // 64)
        )
        return np.unpackbits(words.astype("<u8").view(np.uint8), axis=1)


class Ngrams:
    """Lowercase character n-grams for a batch of texts, with each run of non-letters collapsed to one separator."""

    def __init__(self, texts: pa.Array, space: ProfileConfig):
        self._space = space
        codes = np.frombuffer(
            f" {' '.join(texts.to_pylist())} ".encode("utf-32-le"), np.uint32
        )
        unique_codes = np.flatnonzero(np.bincount(codes))
        normalized = [
            ord(char.lower()[0]) if char.isalpha() else _SEPARATOR_CODE
            for char in map(chr, unique_codes)
        ]
        alphabet, alphabet_indices = np.unique(normalized, return_inverse=True)
        self._letter_bits = len(alphabet).bit_length()
        code_to_letter = np.zeros(
            unique_codes[-1] + 1,
            np.int32 if self._letter_bits * space.order < 32 else np.int64,
        )
        code_to_letter[unique_codes] = alphabet_indices
        letters = code_to_letter[codes]

        # The separator sorts before all letters, so its index is 0. Adjacent texts share the separator between them.
        keep_indices = np.flatnonzero(
            np.concatenate([[True], (letters[1:] | letters[:-1]) > 0])
        )
        letters = letters[keep_indices]
        self._gaps = (
            np.searchsorted(
                keep_indices,
                lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1),
                "right",
            )
            - 1
        )
        self._keys = np.zeros(max(len(letters) - space.order + 1, 0), letters.dtype)
        for position in range(space.order):
            self._keys |= letters[position : position + len(self._keys)] << (
                position * self._letter_bits
            )
        vectors = space.letter_vectors(alphabet)
        self._rotated = [
            np.packbits(np.roll(vectors, position, axis=1), axis=1)
            for position in range(space.order)
        ]

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct n-grams and their weights, 1 + floor(log2(count)), so no repeated word dominates."""
        start, end = self._gaps[row : row + 2]
        stop = end + 2 - self._space.order if end > start else start
        keys, counts = np.unique(self._keys[start:stop], return_counts=True)
        return keys, np.frexp(counts)[1]

    def profiles(self) -> np.ndarray:
        """Return each text's profile vector. N-grams common to many texts are summed in one exact matrix product."""
        keys, weights = zip(*map(self.of, range(len(self._gaps) - 1)))
        offsets = lengths_to_offsets(list(map(len, keys)))
        keys = np.concatenate(keys)
        weights = np.concatenate(weights)
        text_indices = offsets_to_parent_indices(offsets)
        encoded = pa.array(keys).dictionary_encode()
        num_texts = len(offsets) - 1
        unique_keys = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        doc_freqs = np.bincount(codes)
        common = np.argsort(-doc_freqs)[
            : min(np.count_nonzero(doc_freqs > num_texts // 20), _COMMON_NGRAMS)
        ]
        code_to_column = np.full(len(unique_keys), len(common))
        code_to_column[common] = np.arange(len(common))
        columns = code_to_column.take(codes)
        matrix = np.zeros((num_texts, len(common) + 1), np.float32)
        matrix[text_indices, columns] = weights
        negative_sums = matrix[:, :-1] @ self._bind(unique_keys[common]).astype(
            np.float32
        )
        profiles = (
            matrix[:, :-1].sum(axis=1, keepdims=True) - 2 * negative_sums
        ).astype(np.float64)
        rare_indices = np.flatnonzero(columns == len(common))
        for profile, indices in zip(
            profiles, np.split(rare_indices, np.searchsorted(rare_indices, offsets[1:]))
        ):
            profile += self.bundle(keys[indices], weights[indices])
        return profiles

    def bundle(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the integer-weighted sum of the n-gram vectors.

        Eight components are added at once as the bytes of a 64-bit word, in chunks small enough that no byte overflows.
        """
        weights = weights.astype(np.int64)
        if (is_large := weights >= 32).any():
            return 32 * self.bundle(
                keys[is_large], weights[is_large] // 32
            ) + self.bundle(keys, weights % 32)
        negative_sums = np.zeros(self._space.dimensions, np.int64)
        for start, stop in iter_weighted_spans(weights, 255):
            words = self._bind(keys[start:stop]).view(np.uint64)
            negative_sums += np.einsum(
                "i,ij->j", weights[start:stop].view(np.uint64), words
            ).view(np.uint8)
        return weights.sum() - 2 * negative_sums

    def _bind(self, keys: np.ndarray) -> np.ndarray:
        """Return one bit vector per n-gram: the product of its rotated letter vectors."""
        product = 0
        for position, rotated in enumerate(self._rotated):
            product ^= rotated.take(
                (keys >> (position * self._letter_bits))
                & ((1 << self._letter_bits) - 1),
                axis=0,
            )
        return np.unpackbits(product).reshape(len(keys), self._space.dimensions)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one unit-length prototype per language, sorted by language."""

    space: ProfileConfig
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = Ngrams(texts, self.space).profiles()
            has_letters = profiles.any(axis=1)
            similarities = (l2_normalize_rows(profiles) @ self.prototypes.T).round(12)
            predictions[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)[has_letters]
            ]
            scores = similarities.max(axis=1)
        fields = [pa.array(predictions, pa.string()), pa.array(scores.clip(0, 1))]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def fit_languages(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    space: ProfileConfig = ProfileConfig(),
) -> LanguageModel:
    """Fit one prototype per language on all rows with a non-null language, including duplicates.

    Each task emits one vector per language, so a dominant language does not cause skew. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` languages. Empty input gives a model with no languages.
    """

    def aggregate_by_language(batches):
        totals = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
        for batch in split_text_batches(batches):
            ngrams = Ngrams(batch["text"], space)
            ngrams_by_language = defaultdict(list)
            for row, language in enumerate(batch["language"].to_pylist()):
                ngrams_by_language[language].append(ngrams.of(row))
            for language, weighted_ngrams in ngrams_by_language.items():
                keys, weights = map(np.concatenate, zip(*weighted_ngrams))
                keys, key_indices = np.unique(keys, return_inverse=True)
                totals[language] += ngrams.bundle(
                    keys, np.bincount(key_indices, weights)
                )
            _check_language_count(len(totals))
        if totals:
            yield pa.record_batch(
                {"language": list(totals), "vector": list(totals.values())}
            )

    label = column(language_column).cast("string")
    train_df = docs.select(
        label.alias("language"), sanitize_text(text_column).alias("text")
    )
    partial_sums_df = train_df.dropna(subset="language").mapInArrow(
        aggregate_by_language, "language string, vector array<long>"
    )
    components_df = partial_sums_df.select(
        "language", posexplode("vector").alias("position", "value")
    )
    sums = components_df.groupBy("language", "position").agg(
        F.sum("value").alias("total")
    )
    sums = (
        sums.orderBy("language", "position")
        .limit((MAX_LANGUAGES + 1) * space.dimensions)
        .toArrow()
    )
    languages = sums["language"][:: space.dimensions].to_pylist()
    _check_language_count(len(languages))
    return LanguageModel(
        space,
        languages,
        l2_normalize_rows(sums["total"].to_numpy().reshape(-1, space.dimensions) * 1.0),
    )


def _check_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"the language column holds more than {MAX_LANGUAGES} values")


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the full text's cosine similarity (0 to 1) to that language's prototype.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Rows are scored independently, without a shuffle.
    """
    return expand_struct(docs, _predict_language(docs, model, text_column))


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Keep the rows whose text is more similar to a known language than expected by chance.

    If the model has no languages to compare against, keep every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_column).rlike(r"\p{L}"))
    return docs.filter(
        _predict_language(docs, model, text_column)["score"]
        >= lit(model.space.chance_cosine)
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    return apply_text_udf(
        text_column,
        lambda: broadcast_model.load().predict,
        "lang_pred string, score double",
    )
