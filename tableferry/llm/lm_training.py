"""Train the attention model on every token of a corpus, using local Adam steps and parameter averaging.

Documents are hash-partitioned across logical workers (the ``lane`` column), which train in rounds. All workers in a
round start from the same weights, and the model is then updated with the mean of their weight deltas. The first round
uses a single worker to warm up the model so that averaging works, and each later round uses eight times as many as
the previous one. The number of Spark jobs is therefore logarithmic in the corpus size, and the result does not depend
on the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tableferry.llm.attention import Adam, ModelConfig, AttentionModel
from tableferry.llm.batches import BroadcastModel, lengths_to_offsets, unpack_bytes

_ROUND_GROWTH_FACTOR = 8
_MAX_WORKERS = 1 << 15
_SHUFFLE_BUFFER_TOKENS = 1 << 20
# Batch size per round: after warm-up, low-variance gradients help more than additional steps.
_BATCH_TOKENS = (4096, 16_384, 32_768)
_FIXED_POINT_SCALE = 2.0**24
_SPARSE_VECTOR_DDL = "position long, value long"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Corpora smaller than ``lane_tokens`` get up to ``max_epochs`` epochs; others get one."""

    architecture: ModelConfig = ModelConfig()
    learning_rate: float = 0.04
    lane_tokens: int = 1 << 22
    max_epochs: int = 8
    seed: int = 0


def get_token_id_dtype(vocab_size: int) -> np.dtype:
    """Return the dtype of the token ids packed in the ``pieces`` column."""
    return np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")


def train_model(
    train_df: DataFrame, vocab_size: int, config: TrainingConfig = TrainingConfig()
) -> AttentionModel:
    """Train on a materialized DataFrame of ``pieces`` and a random ``draw`` key. Empty input gives a uniform model."""
    counts = _count_token_ids(train_df, vocab_size)
    model = AttentionModel(counts, config.architecture, config.seed)
    num_tokens = int(counts.sum())
    num_workers = min(math.ceil(num_tokens / config.lane_tokens), _MAX_WORKERS)
    start, round_index = 0, 0
    while start < num_workers:
        stop = min(start * _ROUND_GROWTH_FACTOR + 1, num_workers)
        sharded_df = train_df.select(
            (pmod("draw", lit(num_workers)) - start).cast("int").alias("lane"),
            "draw",
            "pieces",
        )
        round_df = sharded_df.filter(col("lane").between(0, stop - start - 1))
        _train_round(
            model, round_df, round_index, stop - start, num_tokens / num_workers, config
        )
        start, round_index = stop, round_index + 1
    return model


def _count_token_ids(df: DataFrame, vocab_size: int) -> np.ndarray:
    def count_ids(batches):
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = unpack_bytes(batch["pieces"])[0].view(get_token_id_dtype(vocab_size))
            for start in range(0, len(ids), _SHUFFLE_BUFFER_TOKENS):
                counts += np.bincount(
                    ids[start : start + _SHUFFLE_BUFFER_TOKENS], minlength=vocab_size
                )
        yield _to_sparse_batch(counts)

    return _sum_sparse_vectors(
        df.select("pieces").mapInArrow(count_ids, _SPARSE_VECTOR_DDL), vocab_size
    )


def _train_round(
    model: AttentionModel,
    round_df: DataFrame,
    round_index: int,
    num_workers: int,
    tokens_per_worker: float,
    config: TrainingConfig,
) -> None:
    broadcast_model = BroadcastModel(round_df.sparkSession, model)
    id_dtype = get_token_id_dtype(model.padding)
    epochs = max(1, min(config.max_epochs, int(config.lane_tokens / tokens_per_worker)))
    lr = config.learning_rate * 0.7**round_index
    batch_tokens = _BATCH_TOKENS[min(round_index, len(_BATCH_TOKENS) - 1)]

    def train_partition(batches):
        rows = (
            row
            for batch in batches
            for row in zip(batch["lane"].to_pylist(), batch["pieces"])
        )
        for worker_id, worker_rows in groupby(rows, key=lambda row: row[0]):
            local_model = broadcast_model.load()
            rng = np.random.default_rng([config.seed, worker_id])
            progress = 0.0
            initial_weights = _flatten_weights(local_model)
            optimizer = Adam(local_model.weights)
            for ids, offsets in _iter_shuffle_buffers(
                np.frombuffer(pieces.as_py(), id_dtype) for _, pieces in worker_rows
            ):
                windows = local_model.windows(ids, offsets)[0]
                for _ in range(epochs):
                    for batch in local_model.batches(
                        windows.take(rng.permutation(len(windows)), axis=0),
                        batch_tokens,
                    ):
                        optimizer.step(
                            local_model.gradients(batch), lr * max(0.1, 1 - progress)
                        )
                        progress += (
                            len(batch)
                            / len(windows)
                            * len(ids)
                            / (tokens_per_worker * epochs)
                        )
            # Use fixed-point integers so the sum does not depend on aggregation order.
            yield _to_sparse_batch(
                np.rint(
                    (_flatten_weights(local_model) - initial_weights)
                    * _FIXED_POINT_SCALE
                ).astype(np.int64)
            )

    sorted_df = round_df.repartitionById(num_workers, "lane").sortWithinPartitions(
        "lane", "draw"
    )
    deltas_df = sorted_df.mapInArrow(train_partition, _SPARSE_VECTOR_DDL)
    mean_delta = _sum_sparse_vectors(deltas_df, len(_flatten_weights(model))) / (
        _FIXED_POINT_SCALE * num_workers
    )
    for weights in model.weights.values():
        weights += mean_delta[: weights.size].reshape(weights.shape)
        mean_delta = mean_delta[weights.size :]


def _iter_shuffle_buffers(
    sequences: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group complete sequences into shuffle buffers and yield each buffer's token ids and offsets."""
    buffer, num_tokens = [], 0
    for ids in sequences:
        buffer.append(ids)
        num_tokens += len(ids)
        if num_tokens >= _SHUFFLE_BUFFER_TOKENS:
            yield np.concatenate(buffer), lengths_to_offsets(list(map(len, buffer)))
            buffer, num_tokens = [], 0
    if buffer:
        yield np.concatenate(buffer), lengths_to_offsets(list(map(len, buffer)))


def _flatten_weights(model: AttentionModel) -> np.ndarray:
    return np.concatenate([weights.ravel() for weights in model.weights.values()])


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"position": np.flatnonzero(values), "value": values[values != 0]}
    )


def _sum_sparse_vectors(vectors_df: DataFrame, length: int) -> np.ndarray:
    sums = vectors_df.groupBy("position").agg(F.sum("value").alias("total")).toArrow()
    total = np.zeros(length, np.int64)
    total[sums["position"].to_numpy()] = sums["total"].to_numpy()
    return total
