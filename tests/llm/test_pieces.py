import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tableferry.llm.pieces import (
    DEFAULT_MODEL,
    SentencePieceCodec,
    TokenizerMismatchError,
    decode_ids,
    encode_texts,
)
from tableferry.llm.queries import piece_round_trip
from tableferry.sources.folders import read_table
from tests.compare import row_multiset
from tests.helpers import explain_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(model)


@settings(deadline=None, max_examples=200, derandomize=True)
@given(texts=st.lists(st.text() | st.text(" ▁\n\raeth.=-é中"), min_size=1, max_size=5))
def test_encode_and_decode_match_sentencepiece_for_arbitrary_text(
    codec, library, texts
):
    ids = codec.encode(pa.array(texts), add_bos=True, add_eos=True)
    assert ids.to_pylist() == [
        library.encode(text, add_bos=True, add_eos=True) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == list(map(library.decode, ids.to_pylist()))


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    ids=st.lists(
        st.integers(0, 300) | st.sampled_from([0, 1, 2, 28705, 198, 172, 31999]),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, ids):
    assert codec.decode(pa.array([ids])).to_pylist() == [library.decode(ids)]


def test_encode_raises_on_mismatch_with_sentencepiece(model):
    codec = SentencePieceCodec(model)
    codec.merge = lambda segment: [0]
    with pytest.raises(TokenizerMismatchError):
        codec.encode(pa.array(["", "word"]))


def test_rejects_non_bpe_models(model):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="not of merge type"):
        SentencePieceCodec(proto.SerializeToString())


def test_edge_case_and_long_texts_round_trip_through_spark(spark, library):
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(0, 400_000), "ab" * 30_000, " " * 1000]
    rows = (
        decode_ids(encode_texts(with_conflicting_columns(make_documents(spark, texts))))
        .toArrow()
        .sort_by("doc_id")
    )
    expected = [library.encode(text or "", add_eos=True) for text in texts]
    assert rows["ids"].to_pylist() == expected
    assert rows["decoded"].to_pylist() == library.decode(expected)
    assert set(rows["record"].to_pylist()) == {"extra"}


def test_handles_invalid_ids_invalid_utf8_and_empty_input(spark, library):
    ids_df = table(
        spark, [(None,), ([],), ([None, 264],), ([99_999],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df).collect()] == [
        "",
        "",
        "a",
        library.decode([0]),
    ]
    # Deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        encode_texts(invalid_utf8_df, decode=True).toArrow()["decoded"][0].as_py()
        == "a�"
    )
    assert encode_texts(make_documents(spark, [])).collect() == []


def test_corpus_digests_match_sentencepiece_in_a_single_pass(spark, data_dir, library):
    def compute_digests(row):
        ids = library.encode(row.text or "", add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        return (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    result = piece_round_trip(spark, data_dir)
    assert [
        explain_plan(result, "simple").count(node)
        for node in ("EvalPython", "Exchange")
    ] == [1, 0]
    assert row_multiset(result) == row_multiset(
        list(map(compute_digests, read_table(spark, data_dir, "documents").collect()))
    )
