"""Score texts with a causal self-attention model and a word unigram baseline with add-one smoothing.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token. The
attention model takes each word's SentencePiece ids; see ``attention`` for the model and ``lm_training`` for training.

Word counts stay in a DataFrame. A bounded number of the most frequent words is broadcast, which removes the hot keys
from the join that looks up the remaining words.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tableferry.llm.attention import AttentionModel
from tableferry.llm.batches import (
    SLICE_BYTES,
    BroadcastModel,
    apply_text_udf,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    iter_weighted_spans,
    split_words,
    split_text_batches,
    unpack_bytes,
)
from tableferry.llm.frames import column, materialize, sanitize_text
from tableferry.llm.lm_training import TrainingConfig, get_token_id_dtype, train_model
from tableferry.llm.pieces import DEFAULT_MODEL
from tableferry.llm.vocabularies import read_vocabulary

_MAX_BUFFERED_WORDS = 1 << 20
_ENCODED_DDL = "n_tokens long, n_frequent long, frequent_logs double, rare_words array<string>, pieces binary, n_pieces long"


def score_texts(
    docs: DataFrame,
    held_out: Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    model_path: str | None = None,
    training: TrainingConfig = TrainingConfig(),
    frequent_words: int = 1 << 18,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score every row. Texts are never truncated.

    Output columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N),
    ``base_score`` (the sum of log10((count + 1) / (N + V + 1)) for V distinct training tokens), ``score`` (the
    attention model's log10 probability of the text) and ``n_pieces`` (the number of token ids it scored).

    A null or empty text consists of the EOS token only. Duplicate rows are each trained on and scored, and ids may be
    null or non-unique. Without training rows all token ids are equally likely. Empty input gives an empty result.
    ``frequent_words`` limits the broadcast size and does not affect results.
    """
    texts = docs.select(
        column(id_column).alias("doc_id"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_text(text_column).alias("text"),
    )
    tokenizer_proto = read_vocabulary(docs.sparkSession, model_path, DEFAULT_MODEL)
    counts_df = materialize(_count_words(texts.filter("NOT held_out")))
    encoded_df = materialize(
        _encode(
            texts, tokenizer_proto, _collect_frequent_words(counts_df, frequent_words)
        )
    )
    train_df = encoded_df.filter("NOT held_out")
    model = train_model(
        train_df,
        SentencePieceProcessor(model_proto=tokenizer_proto).vocab_size(),
        training,
    )

    num_eos = train_df.count()
    num_distinct_words, num_words = counts_df.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    num_tokens = num_words + num_eos
    vocab_size = num_distinct_words + (num_eos > 0)
    rare_df = encoded_df.select("row", explode("rare_words").alias("word")).join(
        counts_df.hint("shuffle_hash"), "word"
    )
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_logs")
    )
    scored_df = encoded_df.withColumn(
        "score", _compute_log10_probability(encoded_df, model)
    ).drop("pieces", "rare_words")
    log_count_sum = (
        col("frequent_logs") + coalesce("rare_logs", lit(0.0)) + math.log10(num_eos + 1)
    )
    return scored_df.join(rare_df, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_frequent") + coalesce("n_rare", lit(0)) + int(num_eos > 0)).alias(
            "n_known"
        ),
        lit(num_tokens).cast("long").alias("train_tokens"),
        F.round(
            log_count_sum - col("n_tokens") * math.log10(num_tokens + vocab_size + 1), 9
        ).alias("base_score"),
        "score",
        "n_pieces",
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"}).to_batches()

    def count_words(batches):
        buffer = []
        for batch in split_text_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            buffer.append(
                pa.table({"word": words.spellings, "count": np.bincount(words.codes)})
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts_df = texts.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect frequent short words, using the lowest power-of-two count threshold that selects at most ``limit``."""
    counts_df = counts_df.filter(octet_length("word") <= 64).withColumn(
        "power", floor(log2("count"))
    )
    min_power, num_words = 64, 0
    for power, bucket_size in sorted(
        counts_df.groupBy("power").count().collect(), reverse=True
    ):
        num_words += bucket_size
        if num_words <= limit:
            min_power = power
    return counts_df.filter(col("power") >= min_power).select("word", "count").toArrow()


def _encode(texts: DataFrame, tokenizer_proto: bytes, frequent: pa.Table) -> DataFrame:
    """Return each row's packed token ids, its frequent words' contribution to the base score, and its rare words."""
    words = frequent["word"].combine_chunks()
    pieces = _encode_words(words, SentencePieceProcessor(model_proto=tokenizer_proto))
    broadcast_model = BroadcastModel(
        texts.sparkSession,
        (tokenizer_proto, words, pieces, np.log10(frequent["count"].to_numpy() + 1)),
    )

    def make_encoder():
        proto, *lookup_arrays = broadcast_model.load()
        return partial(
            _encode_slice, SentencePieceProcessor(model_proto=proto), *lookup_arrays
        )

    shuffle_key = xxhash64("doc_id", "text").alias("draw")
    # Use larger slices than usual because Arrow rebuilds the frequent-word hash table for each slice.
    fields = apply_text_udf("text", make_encoder, _ENCODED_DDL, 4 * SLICE_BYTES)
    encoded_df = texts.select("doc_id", "held_out", shuffle_key, fields.alias("fields"))
    return encoded_df.select(
        "doc_id",
        "held_out",
        "draw",
        "fields.*",
        monotonically_increasing_id().alias("row"),
    )


def _encode_words(words: pa.Array, library: SentencePieceProcessor) -> pa.Array:
    """Return the packed token ids of each word."""
    id_lists = library.encode(
        words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
    )
    ids = np.fromiter(
        chain.from_iterable(id_lists), get_token_id_dtype(library.vocab_size())
    )
    return pack_bytes(
        ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    )


def _encode_slice(
    library: SentencePieceProcessor,
    frequent: pa.Array,
    pieces: pa.Array,
    logs: np.ndarray,
    texts: pa.Array,
) -> pa.StructArray:
    """Encode texts using the frequent words' precomputed pieces and log counts. Rare words are indexed after them."""
    words = split_words(pc.ascii_lower(texts))
    word_indices = (
        pc.index_in(words.spellings, frequent).fill_null(-1).to_numpy().copy()
    )
    rare_codes = np.flatnonzero(word_indices < 0)
    word_indices[rare_codes] = len(frequent) + np.arange(len(rare_codes))
    word_indices = word_indices.take(words.codes)
    rare_positions = np.flatnonzero(word_indices >= len(frequent))
    rare_offsets, logs = np.searchsorted(rare_positions, words.offsets), np.append(
        logs, 0
    ).take(word_indices, mode="clip")

    id_dtype = get_token_id_dtype(library.vocab_size())
    pieces = pa.concat_arrays(
        [pieces, _encode_words(words.spellings.take(rare_codes), library)]
    )
    data, offsets = unpack_bytes(pieces.take(word_indices))
    offsets = offsets[words.offsets] // id_dtype.itemsize
    ids = np.insert(data.view(id_dtype), offsets[1:], library.eos_id())
    fields = {
        "n_tokens": np.diff(words.offsets) + 1,
        "n_frequent": np.diff(words.offsets - rare_offsets),
        "frequent_logs": np.array(
            [log_counts.sum() for log_counts in np.split(logs, words.offsets[1:-1])]
        ),
        "rare_words": pack_lists(
            words.spellings.take(words.codes[rare_positions]), rare_offsets
        ),
        "pieces": pack_bytes(ids, offsets + np.arange(len(offsets))).cast(pa.binary()),
        "n_pieces": np.diff(offsets) + 1,
    }
    return pa.record_batch(fields).to_struct_array()


def _compute_log10_probability(encoded_df: DataFrame, model: AttentionModel) -> Column:
    broadcast_model = BroadcastModel(encoded_df.sparkSession, model)

    def score(pieces: pa.Array) -> pa.Array:
        local_model = broadcast_model.load()
        scores = np.zeros(len(pieces))
        id_dtype = get_token_id_dtype(local_model.padding)
        for start, stop in iter_weighted_spans(
            pc.binary_length(pieces).to_numpy(), SLICE_BYTES
        ):
            data, offsets = unpack_bytes(pieces[start:stop])
            scores[start:stop] = local_model.log10_probabilities(
                data.view(id_dtype), offsets // id_dtype.itemsize
            )
        return pa.array(scores)

    return arrow_udf(score, "double")("pieces")
