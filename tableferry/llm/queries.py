"""Queries that run each operator with production settings on a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tableferry.llm.chat import build_speaker_views, with_token_masks
from tableferry.llm.exact_search import exact_top_k
from tableferry.llm.frames import in_fold
from tableferry.llm.jaccard import jaccard_join
from tableferry.llm.language import LanguageModel, fit_languages, identify_languages
from tableferry.llm.lm_scoring import score_texts
from tableferry.llm.mixing import MixConfig, plan_mix
from tableferry.llm.pieces import encode_texts
from tableferry.llm.projected_search import approximate_top_k
from tableferry.llm.quality import QualityModel, fit_quality, score_quality
from tableferry.llm.sharding import assign_shards
from tableferry.sources.folders import read_table

# Each pair is (number of folds that ids are hashed into, fold held out from training).
QUALITY_FOLD = (4, 2)
LANGUAGE_MODEL_FOLD = (7, 2)
LANGUAGE_FOLD = (5, 0)
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training data for each speaker, with character- and token-level loss masks."""
    views = with_token_masks(
        build_speaker_views(read_table(spark, data_dir, "conversations"))
    )
    num_turns = size("messages").alias("n_turns")
    return views.select(
        "conv_id",
        "speaker",
        "part",
        num_turns,
        "text",
        "loss_spans",
        "input_ids",
        "loss_mask",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def compute_token_digests(docs: DataFrame) -> DataFrame:
    """Return each row's EOS-terminated token ``ids``, token count, and SHA-256 digests of the ids and decoded text."""
    return encode_texts(docs.select("doc_id", "text"), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests for comparing two tokenizations of the corpus without storing the token ids."""
    return compute_token_digests(read_table(spark, data_dir, "documents")).drop("ids")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count and return their positions, sizes (bytes + 1) and checksums.

    ``law`` names the balancing criterion. ``grown_shard`` is null because adding a 17th shard would move most rows.
    """
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 16
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs`` with the labels in ``data_dir``, holding out one of four folds."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels.filter(~in_fold("doc_id", *QUALITY_FOLD)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the kNN quality classifier."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *QUALITY_FOLD).alias("held_out")
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id", held_out, "score", "predicted"
    )


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained with one of seven folds held out."""
    return score_texts(
        read_table(spark, data_dir, "documents"),
        in_fold("doc_id", *LANGUAGE_MODEL_FOLD),
    )


def train_language_profiles(docs: DataFrame) -> LanguageModel:
    """Train language prototypes on ``docs``, holding out one of five folds."""
    return fit_languages(docs.filter(~in_fold("doc_id", *LANGUAGE_FOLD)))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its hyperdimensional profile."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *LANGUAGE_FOLD).alias("held_out")
    return identify_languages(docs, train_language_profiles(docs)).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def quantized_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th id by integer inner product, with vectors quantized to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors.filter(col("vec_id") % 100 == 0), vectors, 10, scale=1024
    )


QUANTIZED_NEIGHBOURS_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def projected_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th id by inner product, using the random projection index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, 20)


def words_in_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, including repeats, and its assigned shards."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source"),
        TRAINING_MIX,
    )
    by_document = plan.groupBy(
        "row_key", "copy", "doc_id", "size", "source_size", "target"
    )
    shards = sort_array(collect_list("shard")).alias("shards")
    return by_document.agg((count("shard") * col("size")).alias("taken"), shards).drop(
        "row_key", "copy"
    )
