"""Chat formatting that renders each conversation once per participant, with that participant as the assistant.

In a participant's view, their own turns get the assistant role and are trained on. The other participants become
named users, and system turns are unchanged::

    <|im_start|>user name=ana
    Is it raining?<|im_end|>
    <|im_start|>assistant
    Not yet.<|im_end|>
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    expr,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
    xxhash64,
)
from tiktoken import Encoding

from tableferry.llm.batches import (
    BroadcastModel,
    lengths_to_offsets,
    pack_lists,
    iter_weighted_spans,
)
from tableferry.llm.frames import (
    broadcast_if_small,
    column,
    materialize,
    sanitize_text,
    expand_struct,
)
from tableferry.llm.numbering import number_rows
from tableferry.llm.vocabularies import read_vocabulary

START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default vocabulary: contractions, words, numbers, punctuation and whitespace.
DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Very long runs overflow that regex's stack, so texts are encoded in chunks, split at word boundaries if possible.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?= \S))|.{20000}", re.DOTALL)
_TOKENIZER_BATCH_BYTES = 1 << 19


def build_speaker_views(
    turns: DataFrame,
    *,
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    system_speaker: str = "system",
    max_turns: int = 256,
) -> DataFrame:
    """Return one row per conversation, participant and part, with ``conv_id``, ``speaker``, zero-based ``part``, and:

    - ``messages``: each turn's ``role``, ``name`` (for users), ``content`` and whether it is ``trained`` on;
    - ``text``: the rendered conversation, with any markers in a turn's content escaped by a backslash;
    - ``loss_spans``: zero-based ``start`` and ``end`` character offsets of each assistant turn with its end marker.

    A conversation longer than ``max_turns`` is split into consecutive parts, so that no task or row holds all of it.
    Every part is rendered for every participant, and no turn is dropped or truncated.

    Null text becomes empty, a null speaker becomes ``unknown``, and turns with a null conversation id form one
    conversation. Turns with a null order value sort last, ties are broken by speaker and text hash, and duplicate
    rows are kept. A conversation with only system turns is rendered once, with a null speaker and no spans.
    """
    order = column(order_column)
    text = sanitize_text(text_column)
    speaker = coalesce(column(speaker_column).cast("string"), lit(UNKNOWN_SPEAKER))
    sort_key = struct(
        order.isNull().alias("last"),
        order.alias("number"),
        speaker.alias("speaker"),
        xxhash64(text),
    )
    # Wrap the id in a struct to make joins on it null-safe.
    turns = turns.select(
        struct(column(conversation_column).alias("id")).alias("conversation"),
        struct(
            sort_key.alias("place"), speaker.alias("speaker"), text.alias("text")
        ).alias("turn"),
    )
    turn_counts = turns.groupBy("conversation").count()
    long_conversations = broadcast_if_small(
        materialize(turn_counts.filter(col("count") > max_turns).select("conversation"))
    )
    views = _build_short_conversation_views(
        turns.join(long_conversations, "conversation", "left_anti"), system_speaker
    ).unionByName(
        _build_long_conversation_views(
            turns.join(long_conversations, "conversation", "left_semi"),
            system_speaker,
            max_turns,
        )
    )
    messages = transform(
        "turns", lambda turn: _build_message(turn, col("speaker"), system_speaker)
    )
    views = views.select(
        col("conversation.id").alias("conv_id"),
        "speaker",
        "part",
        messages.alias("messages"),
    )
    return views.withColumns(
        {
            "text": array_join(transform("messages", _render_message), ""),
            "loss_spans": _compute_loss_spans(col("messages")),
        }
    )


def _build_short_conversation_views(turns: DataFrame, system_speaker: str) -> DataFrame:
    conversations = turns.groupBy("conversation").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    participants = array_remove(array_distinct("turns.speaker"), system_speaker)
    return conversations.select(
        "*",
        lit(0).cast("long").alias("part"),
        explode_outer(participants).alias("speaker"),
    )


def _build_long_conversation_views(
    turns: DataFrame, system_speaker: str, max_turns: int
) -> DataFrame:
    numbered = materialize(
        number_rows(turns, [col("conversation"), col("turn.place")], "number")[0]
    )
    start_offsets = materialize(
        numbered.groupBy("conversation").agg(F.min("number").alias("first"))
    )
    part = expr(f"(number - first) div {int(max_turns)}").alias("part")
    parts = numbered.join(broadcast_if_small(start_offsets), "conversation").groupBy(
        "conversation", part
    )
    participants = numbered.select("conversation", "turn.speaker").filter(
        col("speaker") != system_speaker
    )
    participants = broadcast_if_small(materialize(participants.distinct()))
    return parts.agg(sort_array(collect_list("turn")).alias("turns")).join(
        participants, "conversation", "left"
    )


def _build_message(turn: Column, assistant: Column, system_speaker: str) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(assistant)
    is_system = turn["speaker"] == system_speaker
    return struct(
        when(is_assistant, "assistant")
        .when(is_system, "system")
        .otherwise("user")
        .alias("role"),
        when(~is_assistant & ~is_system, turn["speaker"]).alias("name"),
        turn["text"].alias("content"),
        is_assistant.alias("trained"),
    )


def _render_header(message: Column) -> Column:
    """Render the header after the start marker. Names are URL-encoded to prevent newline injection and spoofing."""
    return concat(
        concat_ws(" name=", message["role"], url_encode(message["name"])), lit("\n")
    )


def _escape_content(message: Column) -> Column:
    return replace(message["content"], lit("<|im_"), lit("<\\|im_"))


def _render_message(message: Column) -> Column:
    return concat(
        lit(START), _render_header(message), _escape_content(message), lit(END + "\n")
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + len(START) + length(_render_header(message))
        end = start + length(_escape_content(message)) + len(END)
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], appended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(messages, initial, accumulate_spans)["spans"]


def with_token_masks(
    views: DataFrame, tokenizer_path: str | None = None, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` (0 or 1 per token) to the output of ``build_speaker_views``.

    The tokenizer is a tiktoken ranks file. The first id after the ranks is reserved for end-of-text, and the start and
    end markers get the next two. Headers and contents are encoded separately, so no token crosses a loss span boundary.
    """
    vocabulary = BroadcastModel(
        views.sparkSession,
        read_vocabulary(views.sparkSession, tokenizer_path, DEFAULT_TOKENIZER),
    )

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lines = map(bytes.split, vocabulary.load().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokenizer = Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for conversations in batches:
            sizes = lengths_to_offsets(
                pc.binary_length(conversations.flatten().field("body")).to_numpy()
                + len(START + END)
            )
            sizes = np.diff(
                sizes[lengths_to_offsets(conversations.value_lengths().to_numpy())]
            )
            for start, stop in iter_weighted_spans(sizes, _TOKENIZER_BATCH_BYTES):
                yield _tokenize_with_loss_masks(conversations[start:stop], tokenizer)

    udf = arrow_udf(tokenize, "input_ids array<int>, loss_mask array<tinyint>")
    return expand_struct(
        views, udf.asNondeterministic()(transform("messages", _build_message_segments))
    )


def _build_message_segments(message: Column) -> Column:
    return struct(
        _render_header(message).alias("header"),
        _escape_content(message).alias("body"),
        message["trained"].alias("trained"),
    )


def _tokenize_with_loss_masks(
    conversations: pa.ListArray, tokenizer: Encoding
) -> pa.StructArray:
    headers, bodies, trained = (
        field.to_pylist() for field in conversations.flatten().flatten()
    )
    ids_by_text = {
        text: list(
            chain.from_iterable(
                map(tokenizer.encode_ordinary, _TEXT_CHUNK_PATTERN.findall(text))
            )
        )
        for text in {"\n", *headers, *bodies}
    }
    start_id = tokenizer.n_vocab + 1
    end_id = tokenizer.n_vocab + 2
    segments, mask_values = [], []
    for header, body, is_trained in zip(headers, bodies, trained):
        segments += [
            [start_id, *ids_by_text[header]],
            [*ids_by_text[body], end_id],
            ids_by_text["\n"],
        ]
        mask_values += [0, is_trained, 0]
    lengths = np.array([len(segment) for segment in segments])
    offsets = lengths_to_offsets(lengths)[
        3 * lengths_to_offsets(conversations.value_lengths().to_numpy())
    ]
    fields = np.fromiter(chain.from_iterable(segments), np.int32), np.repeat(
        np.array(mask_values, np.int8), lengths
    )
    return pa.StructArray.from_arrays(
        [pack_lists(field, offsets) for field in fields], ["input_ids", "loss_mask"]
    )
