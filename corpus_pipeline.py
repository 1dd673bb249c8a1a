"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns and values, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm import queries
from tableferry.llm.frames import materialize
from tableferry.llm.jaccard import drop_near_duplicates
from tableferry.llm.language import filter_known_languages
from tableferry.llm.mixing import mix_sources
from tableferry.llm.quality import filter_by_quality
from tableferry.sources.folders import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages declared in the corpus."""
    return filter_known_languages(docs, queries.train_language_profiles(docs))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by their labelled neighbours. Keep all if there are no labels."""
    return filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact duplicates, near-duplicates and repeated rows."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document 0, 1 or 2 times so that every source, including null, meets its target."""
    return mix_sources(docs, queries.TRAINING_MIX, placement=False)


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Compute token ids for each row of the mix, plus digests of the ids and of the decoded text."""
    return queries.compute_token_digests(docs)


STAGES = [
    ("language_id", language_id),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
