import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm.language import (
    Ngrams,
    ProfileConfig,
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from tableferry.llm.queries import predicted_languages
from tableferry.sources.folders import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ta ko mi ren sul",
    "bb": "schü pfer zug wich",
    "cc": "да не ли мо ру",
}
EXAMPLES = [
    (language, generate_text(n, 60, syllables))
    for language, syllables in SYLLABLES.items()
    for n in range(30)
]


def reference_profile(text, config):
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    padded = f" {' '.join(words)} " if words else ""
    profile = np.zeros(config.dimensions)
    for ngram, count in Counter(
        padded[i : i + config.order] for i in range(len(padded) - config.order + 1)
    ).items():
        vectors = 1 - 2.0 * config.letter_vectors(np.array(list(map(ord, ngram))))
        rotated = [np.roll(vector, position) for position, vector in enumerate(vectors)]
        profile += count.bit_length() * np.prod(rotated, axis=0)
    return profile


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        table(
            spark, [*EXAMPLES, (None, "qqq"), ("aa", None)], "lang string, text string"
        )
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_profiles_match_reference_implementation(order):
    config = ProfileConfig(128, order)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5400)))
    for texts in (
        [""],
        [
            *EDGE_CASE_TEXTS[1:],
            "",
            "İß Ab",
            cjk_text,
            *(text for _, text in EXAMPLES[::3]),
            "!",
        ],
    ):
        assert np.array_equal(
            Ngrams(pa.array(texts), config).profiles(),
            [reference_profile(text, config) for text in texts],
        )


def test_prototype_is_normalized_sum_of_language_profiles(model):
    texts = pa.array([text for language, text in EXAMPLES if language == "bb"])
    profile_sum = Ngrams(texts, model.space).profiles().sum(axis=0)
    assert model.languages == ["aa", "bb", "cc"]
    assert model.prototypes[1] == pytest.approx(
        profile_sum / np.linalg.norm(profile_sum)
    )


def test_handles_edge_cases_unknown_languages_and_long_texts(spark, model):
    long_text = f"{generate_text(1, 20, SYLLABLES['aa'])} {generate_text(2, 300_000, SYLLABLES['cc'])}"
    docs_df = with_conflicting_columns(
        make_documents(
            spark,
            [None, "", "12 + 3 🙂", "Pferzug!", "Pferzug!", long_text, "αβγ δεζ ηθι"],
        )
    )
    predictions = (
        identify_languages(docs_df, model).select("lang_pred", "score").collect()
    )
    assert predictions[:3] == [("und", 0)] * 3 and predictions[3] == predictions[4]
    assert [row.lang_pred for row in predictions[4:6]] == ["bb", "cc"]
    assert filter_known_languages(docs_df, model).select(
        "doc_id", "score"
    ).collect() == [(n, "extra") for n in (3, 4, 5)]


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_languages(table(spark, [], "lang string, text string"))
    assert identify_languages(make_documents(spark, ["word"]), model).collect() == [
        (0, "word", "und", 0)
    ]
    assert filter_known_languages(
        make_documents(spark, ["word", "12", None]), model
    ).collect() == [(0, "word")]


def test_held_out_accuracy(spark, data_dir):
    rows = (
        predicted_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
