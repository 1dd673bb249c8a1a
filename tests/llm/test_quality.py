import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm.quality import (
    QualityModel,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from tableferry.llm.queries import train_quality_model, quality_scores
from tableferry.sources.folders import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS = "doc_id long, quality int"


def corrupted_text(seed):
    """Generate deliberately corrupted text."""
    return generate_text(seed, 80).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 80) if n % 3 else corrupted_text(n) for n in range(90)
    ] + [None]
    labels = [(n, int(n % 3 > 0)) for n in range(91)] * 2 + [
        (None, 1),
        (5, None),
        (6, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    return fit_quality(
        docs.union(docs),
        table(spark, labels, LABELS),
        max_examples=60,
        rank=8,
        neighbours=5,
    )


def test_model_size_is_bounded_by_max_examples_and_rank(model):
    assert model.vectors.shape == (60, 8)


def test_scores_match_brute_force_knn(spark, model):
    texts = [
        f"{generate_text(200 + n, 10 * n)} {corrupted_text(300 + n)}" for n in range(30)
    ] + [generate_text(1, 400_000)]
    expected = []
    for vector in model.embed(pa.array(texts)):
        nearest = sorted(
            zip(
                (max(float(vector @ example), 0) for example in model.vectors),
                model.labels,
            )
        )[-5:]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    scored = (
        score_quality(with_conflicting_columns(make_documents(spark, texts)), model)
        .select("score", "predicted")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(expected, abs=1e-8)
    assert [row.predicted for row in scored] == [
        int(score >= 0.7) for score in expected
    ]
    assert (scored[0].predicted, scored[-1].predicted) == (0, 1)


def test_blank_texts_fall_back_to_prior_and_duplicates_get_equal_scores(spark, model):
    scores = [
        row.score
        for row in score_quality(
            make_documents(spark, EDGE_CASE_TEXTS * 2), model
        ).collect()
    ]
    assert scores[:3] == pytest.approx([model.prior] * 3)
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and 0 <= min(scores) <= max(scores) <= 1
    )
    assert model.score(pa.array([""])).to_pylist() == scores[:1]


def test_knn_vote_includes_all_tied_neighbours(model):
    tied_model = QualityModel(
        model.projection,
        model.embed(pa.array(["ta ko"] * 4)),
        np.array([1.0, 0, 0, 0]),
        1,
    )
    assert tied_model.score(pa.array(["ta ko mi"])).to_pylist() == [0.25]


def test_training_excludes_held_out_labels_and_untrained_model_keeps_all_rows(
    spark, tmp_path
):
    labels = (
        spark.range(40)
        .selectExpr("id AS doc_id", "0 AS quality")
        .filter("crc32(string(doc_id)) % 4 = 2")
    )
    labels.coalesce(1).write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_documents(spark, [generate_text(n, 5) for n in range(40)])
    assert (
        filter_by_quality(docs, train_quality_model(docs, str(tmp_path))).count() == 40
    )


def test_classifies_held_out_documents_of_both_classes(spark, data_dir):
    predictions = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rates = dict(predictions.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] < 0.15 and positive_rates[1] > 0.95
