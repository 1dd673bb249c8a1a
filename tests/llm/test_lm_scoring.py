import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tableferry.llm.attention import ModelConfig, AttentionModel
from tableferry.llm.lm_scoring import score_texts
from tableferry.llm.lm_training import TrainingConfig
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

VOCABULARY = 70
IDS = np.random.default_rng(0).integers(VOCABULARY, size=40)
SENTENCE = "the cat sat on a mat and then it ran to see my old dog "


@pytest.fixture
def model():
    """Return a two-head attention model with random double-precision weights."""
    model = AttentionModel(np.arange(VOCABULARY) ** 2, ModelConfig(4, 2, 6, 3, 2))
    rng = np.random.default_rng(1)
    model.weights = {
        name: values + rng.normal(0, 0.5, values.shape)
        for name, values in model.weights.items()
    }
    return model


def score_of(model, ids):
    return model.log10_probabilities(np.array(ids), np.array([0, len(ids)]))[0]


@pytest.mark.parametrize("length", [1, 2, 3, 4, 7])
def test_next_token_probabilities_sum_to_one_at_every_window_position(model, length):
    joint_probs = [
        10 ** score_of(model, [*IDS[:length], token]) for token in range(VOCABULARY)
    ]
    assert sum(joint_probs) / 10 ** score_of(model, IDS[:length]) == pytest.approx(1)


def test_windows_overlap_and_predict_each_token_once(model):
    windows, text_indices = model.windows(IDS, np.array([0, 1, 7, 40]))
    targets = windows[:, 3:].ravel()
    assert np.array_equal(targets[targets != model.padding], model.tree.symbol_of[IDS])
    assert np.array_equal(
        windows[text_indices == 2][1:, :3], windows[text_indices == 2][:-1, 3:]
    )


def test_attention_includes_overlap_but_not_future_tokens_or_other_texts(model):
    def compute_log_probs(ids):
        return model.log_probabilities(model.windows(ids, np.array([0, 40]))[0]).ravel()

    perturbed = IDS.copy()
    perturbed[10] = (IDS[10] + 1) % VOCABULARY
    assert np.flatnonzero(
        ~np.isclose(
            compute_log_probs(IDS), compute_log_probs(perturbed), rtol=1e-12, atol=0
        )
    ).tolist() == [10, 11, 12, 13, 14]
    batch_scores = model.log10_probabilities(IDS, np.array([0, 7, 40]))
    assert batch_scores == pytest.approx(
        [score_of(model, IDS[:7]), score_of(model, IDS[7:])]
    )


def test_gradients_match_finite_differences(model):
    windows = model.windows(IDS, np.array([0, 7, 40]))[0]
    rng = np.random.default_rng(2)
    for name, (rows, gradient) in model.gradients(windows).items():
        initial_weights = model.weights[name]
        direction = rng.normal(size=model.weights[name].shape)
        losses = []
        for step in (1e-6, -1e-6, 0):
            model.weights[name] = initial_weights + step * direction
            losses.append(-model.log_probabilities(windows).sum())
        assert (gradient * direction[rows]).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, rel=1e-4
        ), name


def test_base_scores_match_brute_force_for_frequent_rare_and_unseen_words(spark):
    texts = [
        *(generate_text(n, 50).title() for n in range(30)),
        *EDGE_CASE_TEXTS * 2,
        "É é",
        generate_text(50, 40_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "ta ko")]
    held_out = {doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 7 == 0}
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out
        for token in [*split_words(text), None]
    )
    expected = {}
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        expected[doc_id] = (
            doc_id in held_out,
            len(frequencies),
            np.count_nonzero(frequencies),
            counts.total(),
            pytest.approx(base_score),
        )
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    scored = score_texts(docs, col("doc_id") % 7 == 0, frequent_words=20).collect()
    assert len(scored) == len(rows) and all(-math.inf < row.score < 0 for row in scored)
    assert [row[1:6] for row in scored] == [expected[row.doc_id] for row in scored]


def test_model_averaging_learns_word_order_from_training_rows_only(spark):
    def compute_scores(last_held_out, num_partitions):
        texts = [SENTENCE * 3, " ".join(reversed(SENTENCE.split() * 3)), last_held_out]
        docs = make_documents(
            spark, texts + [SENTENCE * (100 + n) for n in range(100)]
        ).repartition(num_partitions)
        scored = score_texts(
            docs, col("doc_id") < 3, training=TrainingConfig(lane_tokens=100_000)
        )
        return sorted(scored.collect())[:2]

    forward, backward = compute_scores("my dog", 1)
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 2 * forward.score
    assert [
        row.score for row in compute_scores(generate_text(0, 500), 3)
    ] == pytest.approx([forward.score, backward.score], rel=1e-5)


def test_untrained_model_is_uniform_and_empty_input_returns_no_rows(spark):
    (row,) = score_texts(make_documents(spark, ["the cat"]), lit(True)).collect()
    assert row[2:] == (3, 0, 0, 0, pytest.approx(-3 * math.log10(32_000), rel=1e-5), 3)
    assert score_texts(make_documents(spark, []), lit(False)).collect() == []
