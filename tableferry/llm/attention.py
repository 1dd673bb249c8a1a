"""A small causal self-attention language model in numpy, with its gradients and optimizer.

One attention layer, with keys and values shared across heads and a learned relative position bias, feeds one ReLU
layer. The output is a hierarchical softmax over a Huffman tree of the vocabulary, so each token needs only a few
small softmaxes and the probabilities of all ids still sum to one.

Texts are split into overlapping windows. The first ``overlap`` positions of a window are context only, and the other
``stride`` positions each predict the next token, so every token is scored exactly once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from tableferry.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_BRANCHING_FACTOR = 16
_LOGIT_LIMIT = 30
_LOG2_E = math.log2(math.e)
_MASKED_LOGIT = -40
_SCORING_BATCH_TOKENS = 1 << 16
# Each layer processes tokens in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_SIZE = 2000


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions: embedding width, attention heads, hidden units, and window stride and overlap.

    The defaults are tiny, so that training on a whole corpus costs about as much as tokenizing it.
    """

    width: int = 8
    heads: int = 1
    hidden: int = 16
    stride: int = 12
    overlap: int = 4


class NodeTokenSpan(NamedTuple):
    """Consecutive ``tokens`` routed through one tree node, and their ``columns`` in a chunk of branch decisions."""

    node: int
    tokens: slice
    columns: slice


class HuffmanTree:
    """A Huffman tree over token ids. Leaves are renumbered as symbols so that every node covers a contiguous range."""

    def __init__(self, counts: np.ndarray):
        tiebreaker = count()
        heap = [
            (float(frequency) + 0.01, next(tiebreaker), token)
            for token, frequency in enumerate(counts)
        ]
        heapq.heapify(heap)
        num_children = (len(heap) - 2) % (_BRANCHING_FACTOR - 1) + 2
        while len(heap) > 1:
            children = [heapq.heappop(heap) for _ in range(num_children)]
            heapq.heappush(
                heap, (sum(child[0] for child in children), next(tiebreaker), children)
            )
            num_children = _BRANCHING_FACTOR

        tokens, edges, priors = [], [], []

        def visit(weight: float, subtree: int | list) -> None:
            if isinstance(subtree, int):
                tokens.append(subtree)
                return
            starts = []
            num_unused = _BRANCHING_FACTOR - len(subtree)
            for child_weight, _, child in subtree:
                starts.append(len(tokens))
                visit(child_weight, child)
            edges.append(starts + [len(tokens)] * (num_unused + 1))
            priors.append(
                [np.log(child[0] / weight) for child in subtree]
                + [_MASKED_LOGIT] * num_unused
            )

        visit(heap[0][0], heap[0][2])
        self.symbol_of = np.argsort(tokens).astype(np.min_scalar_type(len(tokens)))
        self.edges = np.array(edges)
        self.log_priors = np.array(priors, np.float32)

    def decisions(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[list[NodeTokenSpan], np.ndarray]]:
        """Yield chunks of node spans and branch indices along the paths to ``symbols``, which must be sorted."""
        starts, stops = (
            np.searchsorted(symbols, self.edges[:, end].astype(symbols.dtype))
            for end in (0, -1)
        )
        nodes = np.flatnonzero(stops > starts)
        sizes = np.diff(
            np.searchsorted(symbols, self.edges[nodes].astype(symbols.dtype))
        )
        branches = np.tile(np.arange(_BRANCHING_FACTOR), len(nodes)).repeat(
            sizes.ravel()
        )
        spans = []
        size = 0
        for node, start, stop in zip(
            nodes.tolist(), starts[nodes].tolist(), stops[nodes].tolist()
        ):
            while start < stop:
                length = min(stop - start, _CHUNK_SIZE - size)
                spans.append(
                    NodeTokenSpan(
                        node, slice(start, start + length), slice(size, size + length)
                    )
                )
                start, size = start + length, size + length
                if size in (_CHUNK_SIZE, len(branches)):
                    yield spans, branches[:size]
                    branches, spans, size = branches[size:], [], 0


class AttentionModel:
    """A self-attention language model, initialized to the unigram model of ``counts`` (one entry per token id)."""

    def __init__(
        self,
        counts: np.ndarray,
        architecture: ModelConfig = ModelConfig(),
        seed: int = 0,
    ):
        self.architecture = architecture
        self.tree = HuffmanTree(counts)
        self.padding = len(counts)
        width = architecture.width
        heads = architecture.heads
        hidden = architecture.hidden
        window_size = architecture.overlap + architecture.stride
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.3, (len(counts) + 1, width)),
            "query": rng.normal(0, 0.1 / width, (width, heads * width)),
            "distance": -np.abs(np.arange(window_size) - 1)
            / 4.0 ** np.arange(1, heads + 1)[:, None],
            "dense": rng.normal(0, width**-0.5, (hidden, (1 + heads) * width)),
            "output": np.zeros((len(self.tree.edges), _BRANCHING_FACTOR, hidden)),
        }
        # Hidden unit 0 is always 1, so its output weights are the biases.
        weights["output"][:, :, 0] = self.tree.log_priors
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        self._distances = np.arange(architecture.overlap, window_size)[
            :, None
        ] - np.arange(window_size)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' sliding windows, each with one extra target symbol, and each window's text index."""
        stride = self.architecture.stride
        overlap = self.architecture.overlap
        lengths = np.diff(offsets)
        counts = -(-lengths // stride)
        starts = lengths_to_offsets(overlap + 1 + counts * stride)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
        stream = np.full(starts[-1] + stride, self.padding, self.tree.symbol_of.dtype)
        stream[concat_ranges(starts[:-1] + overlap + 1, lengths)] = (
            self.tree.symbol_of.take(ids)
        )
        window_starts = starts[text_indices] + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        return (
            np.lib.stride_tricks.sliding_window_view(stream, overlap + stride + 1)[
                window_starts
            ],
            text_indices,
        )

    def batches(self, windows: np.ndarray, batch_tokens: int) -> Iterator[np.ndarray]:
        step = max(1, batch_tokens // self.architecture.stride)
        return (windows[start : start + step] for start in range(0, len(windows), step))

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's sum of log10 p(token | preceding tokens in its window)."""
        windows, text_indices = self.windows(ids, offsets)
        log_probs = np.concatenate(
            [
                self.log_probabilities(batch)
                for batch in self.batches(windows, _SCORING_BATCH_TOKENS)
            ]
        )
        return np.bincount(
            text_indices, np.einsum("ij->i", log_probs), len(offsets) - 1
        ) / np.log(10)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each target token, or 0 for padding."""
        mask, (targets, order, inverse_order) = self._mask(), self._by_target(windows)
        features = np.concatenate(
            [
                self._attend(chunk, mask)[0]
                for chunk in self.batches(windows, _CHUNK_SIZE)
            ]
        )
        log_probs = np.zeros(len(targets), features.dtype)
        for spans, exp_logits, totals, target_indices in self._odds(
            targets, self._hidden_layer(features, order)[0]
        ):
            branch_log_probs = np.log(exp_logits.take(target_indices) / totals + 1e-37)
            for _, tokens, columns in spans:
                log_probs[tokens] += branch_log_probs[columns]
        return log_probs.take(inverse_order).reshape(len(windows), -1)

    def gradients(
        self, windows: np.ndarray
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return sparse gradients of the windows' negative log-likelihood, as ``(rows, gradient)`` per weight."""
        output, mask, (targets, order, inverse_order) = (
            self.weights["output"],
            self._mask(),
            self._by_target(windows),
        )
        feature_chunks, backward_fns = zip(
            *(self._attend(chunk, mask) for chunk in self.batches(windows, _CHUNK_SIZE))
        )
        hidden, hidden_backward = self._hidden_layer(
            np.concatenate(feature_chunks), order
        )
        d_hidden, d_output = np.zeros_like(hidden), {}
        for spans, d_logits, totals, target_indices in self._odds(targets, hidden):
            d_logits *= 1 / totals
            d_logits.put(target_indices, d_logits.take(target_indices) - 1)
            for node, tokens, columns in spans:
                d_output[node] = (
                    d_output.get(node, 0) + d_logits[:, columns] @ hidden[:, tokens].T
                )
                d_hidden[:, tokens] += output[node].T @ d_logits[:, columns]

        d_features, d_dense = hidden_backward(d_hidden)
        chunk_indices = np.split(
            inverse_order, np.cumsum([len(chunk) for chunk in feature_chunks])
        )
        d_contexts, d_queries, d_masks = zip(
            *(
                f(d_features.take(idx, axis=0))
                for f, idx in zip(backward_fns, chunk_indices)
            )
        )
        visible = self._distances >= 0
        by_head = (
            sum(d_masks)
            .reshape(len(visible), self.architecture.heads, -1)
            .transpose(1, 0, 2)
        )
        d_distance = np.array(
            [np.bincount(self._distances[visible], head[visible]) for head in by_head]
        )
        return {
            "embedding": _sum_by_symbol(
                windows[:, :-1].ravel(), np.concatenate(d_contexts, axis=1)
            ),
            "query": (slice(None), sum(d_queries)),
            "distance": (slice(None), d_distance),
            "dense": (slice(None), d_dense),
            "output": (np.array(list(d_output)), np.array(list(d_output.values()))),
        }

    def _mask(self) -> np.ndarray:
        """Build the multiplicative causal mask: exp(relative position bias), or 0 for future positions."""
        factors = np.exp(self.weights["distance"])[:, self._distances] * (
            self._distances >= 0
        )
        return factors.transpose(1, 0, 2).reshape(-1, factors.shape[-1])

    def _attend(
        self, windows: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return each query position's concatenated embedding and attention output, and the backward function."""
        weights = self.weights
        width = self.architecture.width
        overlap = self.architecture.overlap
        context = weights["embedding"].take(windows[:, :-1], axis=0)
        keys = np.ascontiguousarray(context.transpose(0, 2, 1))
        query_inputs = context[:, overlap:].reshape(-1, width)
        queries = (query_inputs @ weights["query"]).reshape(len(windows), -1, width)
        attention = queries @ keys
        np.exp(
            attention.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=attention), out=attention
        )
        attention *= mask
        attention /= _broadcast_row_sums(attention)

        def backward(
            d_features: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            d_attended = d_features[:, width:].reshape(queries.shape)
            d_scores = d_attended @ keys
            d_scores -= _broadcast_row_sums(d_scores * attention)
            d_scores *= attention
            d_queries = (d_scores @ context).reshape(len(query_inputs), -1)
            d_context = attention.transpose(0, 2, 1) @ d_attended
            d_context += d_scores.transpose(0, 2, 1) @ queries
            d_query_inputs = d_features[:, :width].copy()
            d_query_inputs += d_queries @ weights["query"].T.copy()
            d_context[:, overlap:] += d_query_inputs.reshape(len(windows), -1, width)
            return (
                d_context.reshape(-1, width).T.copy(),
                query_inputs.T @ d_queries,
                d_scores.sum(axis=0),
            )

        return (
            np.hstack(
                [query_inputs, (attention @ context).reshape(len(query_inputs), -1)]
            ),
            backward,
        )

    def _by_target(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted target symbols, the sort permutation, and its inverse, which restores window order."""
        targets = windows[:, self.architecture.overlap + 1 :].ravel()
        order = np.argsort(targets, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return targets.take(order), order, inverse_order

    def _hidden_layer(
        self, features: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return the hidden activations, one column per token in the given order, and the backward function."""
        dense = self.weights["dense"]
        hidden = np.empty((len(dense), len(order)), features.dtype)
        chunks = [
            slice(start, start + _CHUNK_SIZE)
            for start in range(0, len(order), _CHUNK_SIZE)
        ]
        for chunk in chunks:
            (dense @ features.take(order[chunk], axis=0).T).clip(
                0, np.inf, out=hidden[:, chunk]
            )
        hidden[0] = 1

        def backward(d_hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            d_hidden *= hidden > 0
            d_hidden[0] = 0
            d_features, d_dense = np.empty_like(features), 0
            for chunk in chunks:
                d_dense += d_hidden[:, chunk] @ features.take(order[chunk], axis=0)
                np.matmul(d_hidden[:, chunk].T, dense, out=d_features[chunk])
            return d_features, d_dense

        return hidden, backward

    def _odds(self, targets: np.ndarray, hidden: np.ndarray) -> Iterator[tuple]:
        """Yield each chunk's spans, exponentiated logits (a column per decision), column sums and flat target indices."""
        output = self.weights["output"]
        for spans, branches in self.tree.decisions(targets):
            base2_logits = np.empty((_BRANCHING_FACTOR, len(branches)), hidden.dtype)
            for node, tokens, columns in spans:
                np.matmul(
                    output[node] * _LOG2_E,
                    hidden[:, tokens],
                    out=base2_logits[:, columns],
                )
            exp_logits = np.exp2(base2_logits)
            totals = exp_logits.sum(axis=0)
            if not 1e-15 < totals.min() <= totals.max() < 1e30:
                exp_logits = np.exp2(base2_logits - base2_logits.max(axis=0))
                totals = exp_logits.sum(axis=0)
            yield spans, exp_logits, totals, branches * len(branches) + np.arange(
                len(branches)
            )


class Adam:
    """Sparse Adam (Kingma and Ba, 2015): updates only the rows that have a gradient in the batch."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._means, self._squares = (
            {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
        )

    def step(self, gradients: dict, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, (rows, gradient) in gradients.items():
            # The small constants stop the moments from decaying into subnormal floats, which are slow on CPUs.
            self._means[name][rows] = mean = (
                0.9 * self._means[name][rows] + 0.1 * gradient + 1e-20
            )
            self._squares[name][rows] = mean_square = (
                0.99 * self._squares[name][rows] + 0.01 * gradient**2 + 1e-4
            )
            self._weights[name][rows] -= learning_rate * mean / np.sqrt(mean_square)


def _broadcast_row_sums(values: np.ndarray) -> np.ndarray:
    """Broadcast each row's sum across the row. For short rows, a matmul is far faster than sum and broadcast."""
    length = values.shape[-1]
    return (
        values.reshape(-1, length) @ np.ones((length, length), values.dtype)
    ).reshape(values.shape)


def _sum_by_symbol(
    symbols: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    present = np.bincount(symbols) > 0
    group_indices = (np.cumsum(present) - 1).take(symbols)
    return np.flatnonzero(present), np.column_stack(
        [np.bincount(group_indices, values) for values in components]
    )
