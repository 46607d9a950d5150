"""A log-bilinear language model, trained by noise-contrastive estimation (NCE).

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models" (ICML 2012).
The context word embeddings are multiplied by their position matrices and summed into a prediction r, and

    p(w | history) = q(w) exp(dot(r, output[w]) + bias[w]) / Z(history).

The unigram distribution q is also the noise distribution, so an untrained model equals q and training never needs Z.
For scoring, the output embeddings are quantised to a few hundred centroids. Computing Z then takes one matrix
product and is exact for the quantised model, regardless of vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from marketloom.llm.arrays import sigmoid

BATCH_TOKENS = 2_048
# Both the number of noise samples per group and the number of consecutive tokens that share them.
NOISE_WORDS = 16
WORD_RATE, POSITION_RATE = 0.3, 0.01
CENTROIDS, CLUSTERING_PASSES = 256, 8


def _row_sums(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    width = values.shape[1]
    sums = np.zeros(n_rows * width, values.dtype)
    np.add.at(
        sums, (row_indices[:, None] * width + np.arange(width)).ravel(), values.ravel()
    )
    return sums.reshape(n_rows, width)


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model over word IDs below ``n_words``. The ID ``n_words`` pads the context at the start of a text.

    ``parameters`` stacks the input embeddings, the output embeddings (one row per ID each) and the position matrices.
    The last element of an output embedding is the bias, so the last element of a prediction is fixed at 1.
    """

    n_words: int
    history: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, n_words: int, context_size: int, embedding_dim: int, seed: int
    ) -> LogBilinear:
        inputs = np.random.default_rng(seed).normal(
            0, 0.1, (n_words + 1, embedding_dim)
        )
        positions = np.tile(
            np.eye(embedding_dim) / math.sqrt(context_size), (context_size, 1)
        )
        return cls(
            n_words,
            context_size,
            np.vstack([inputs, np.zeros_like(inputs), positions], dtype=np.float32),
        )

    @property
    def inputs(self) -> np.ndarray:
        return self.parameters[: self.n_words + 1]

    @property
    def outputs(self) -> np.ndarray:
        return self.parameters[self.n_words + 1 : 2 * self.n_words + 2]

    @property
    def positions(self) -> np.ndarray:
        return self.parameters[2 * self.n_words + 2 :].reshape(
            self.history, -1, self.parameters.shape[1]
        )

    def batches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of padded word IDs, each prefixed with the context of its first token."""
        padded = np.insert(
            word_ids, np.repeat(offsets[:-1], self.history), self.n_words
        )
        padded = np.pad(
            padded,
            (0, (self.history - len(padded)) % NOISE_WORDS),
            constant_values=self.n_words,
        )
        for start in range(0, len(padded) - self.history, BATCH_TOKENS):
            yield padded[start : start + self.history + BATCH_TOKENS]

    def predict(self, input_vectors: np.ndarray) -> np.ndarray:
        """Predict a vector for each token after the context prefix, given a batch's input embeddings."""
        n_targets = len(input_vectors) - self.history
        predictions = sum(
            input_vectors[pos : pos + n_targets] @ matrix
            for pos, matrix in enumerate(self.positions)
        )
        predictions[:, -1] = 1
        return predictions


class Trainer:
    """Trains a model in place with Adagrad. ``unigram`` holds the noise probability of each word."""

    def __init__(self, model: LogBilinear, unigram: np.ndarray, seed: int):
        self._model = model
        self._cumulative = np.cumsum(unigram)[:-1]
        self._random = np.random.default_rng(seed)
        self._input_squares, self._output_squares = np.full(
            (2, model.n_words + 1), 0.1, np.float32
        )
        self._position_squares = np.ones_like(model.positions)

    @staticmethod
    def _ascend(
        table: np.ndarray,
        squared_grad_sums: np.ndarray,
        word_ids: np.ndarray,
        grads: np.ndarray,
    ) -> None:
        unique_ids, row_indices = np.unique(word_ids, return_inverse=True)
        grads = _row_sums(row_indices, grads, len(unique_ids))
        squared_grad_sums[unique_ids] += (
            np.einsum("ij,ij->i", grads, grads) / grads.shape[1]
        )
        grads *= WORD_RATE / np.sqrt(squared_grad_sums[unique_ids, None])
        table[unique_ids] = table.take(unique_ids, axis=0) + grads

    def learn(self, batch: np.ndarray) -> None:
        """Run one NCE gradient step to discriminate each target token from its group's noise samples."""
        model = self._model
        targets = batch[self._model.history :]
        noise = self._random.permutation(
            np.searchsorted(
                self._cumulative, np.sort(self._random.random(len(targets)))
            )
        )
        input_vectors = model.inputs.take(batch, axis=0)
        target_vectors = model.outputs.take(targets, axis=0)
        predictions = model.predict(input_vectors)
        grouped_preds = predictions.reshape(-1, NOISE_WORDS, predictions.shape[1])
        noise_vectors = model.outputs.take(noise, axis=0).reshape(grouped_preds.shape)

        is_token = (targets < model.n_words)[:, None]
        log_n_noise = math.log(NOISE_WORDS)
        target_error = (
            sigmoid(log_n_noise - np.einsum("ij,ij->i", predictions, target_vectors))[
                :, None
            ]
            * is_token
        )
        noise_error = sigmoid(
            grouped_preds @ noise_vectors.swapaxes(1, 2) - log_n_noise
        ) * is_token.reshape(-1, NOISE_WORDS, 1)
        prediction_grads = target_error * target_vectors - (
            noise_error @ noise_vectors
        ).reshape(predictions.shape)
        prediction_grads[:, -1] = 0

        input_grads = np.zeros_like(input_vectors)
        position_grads = np.empty_like(model.positions)
        for pos, matrix in enumerate(model.positions):
            input_grads[pos : pos + len(targets)] += prediction_grads @ matrix.T
            position_grads[pos] = (
                input_vectors[pos : pos + len(targets)].T @ prediction_grads
            )
        output_grads = np.vstack(
            [
                target_error * predictions,
                -(noise_error.swapaxes(1, 2) @ grouped_preds).reshape(
                    predictions.shape
                ),
            ]
        )
        self._ascend(model.inputs, self._input_squares, batch, input_grads)
        self._ascend(
            model.outputs, self._output_squares, np.append(targets, noise), output_grads
        )
        self._position_squares += np.square(position_grads)
        model.positions[:] += (
            POSITION_RATE * position_grads / np.sqrt(self._position_squares)
        )


class Scorer:
    """Scores tokens with a trained model whose output embeddings are quantised by ``unigram``-weighted k-means."""

    def __init__(self, model: LogBilinear, unigram: np.ndarray, seed: int):
        outputs = model.outputs[:-1]
        init_probs = np.sqrt(unigram) / np.sqrt(unigram).sum()
        n_clusters = min(CENTROIDS, len(outputs))
        centroids = outputs[
            np.random.default_rng(seed).choice(
                len(outputs), n_clusters, replace=False, p=init_probs
            )
        ]
        for _ in range(CLUSTERING_PASSES):
            similarity = outputs @ centroids.T
            similarity -= np.square(centroids).sum(axis=1) / 2
            _, cluster_ids = np.unique(similarity.argmax(axis=1), return_inverse=True)
            weights = np.bincount(cluster_ids, unigram)
            centroids = (
                _row_sums(cluster_ids, outputs * unigram[:, None], len(weights))
                / weights[:, None]
            ).astype("f4")
        self._model = model
        self._centroids = centroids
        self._nearest = cluster_ids
        self._masses = weights.astype("f4")

    def log10_gains(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio log10(p(w | history) / q(w)) for each token in the given texts."""
        model, log_ratios = self._model, [np.empty(0)]
        for batch in model.batches(word_ids, offsets):
            token_indices = np.flatnonzero(batch[model.history :] < model.n_words)
            logits = (
                self._centroids
                @ model.predict(model.inputs.take(batch, axis=0))[token_indices].T
            )
            logits -= logits.max(axis=0)
            target_logits = logits[
                self._nearest[batch[model.history + token_indices]],
                np.arange(len(token_indices)),
            ]
            log_ratios.append(
                target_logits - np.log(self._masses @ np.exp(logits, out=logits))
            )
        return np.concatenate(log_ratios) / math.log(10)
