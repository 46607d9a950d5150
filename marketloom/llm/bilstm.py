"""A NumPy implementation of a bidirectional LSTM for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from marketloom.llm.arrays import sizes_to_offsets, sigmoid

DIRECTIONS = ("forward", "backward")
BATCH_SEQUENCES = 32
LEARNING_RATE, WEIGHT_DECAY = 0.02, 0.02


def _timestep_indices(offsets: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return the row indices for each timestep. Sequences are sorted longest first to avoid padding."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts, stride = (
        (offsets[order], 1) if direction == "forward" else (offsets[order + 1] - 1, -1)
    )
    return [starts[:count] + stride * step for step, count in enumerate(n_active)]


class BiLstm:
    """A dense layer feeding a forward and a backward LSTM, with a sigmoid output layer over all three.

    Sequences are passed as the concatenated rows of one matrix, with offsets marking their boundaries.
    """

    def __init__(self, n_features: int, width: int = 32, seed: int = 0):
        self.width = width
        self._random = np.random.default_rng(seed)
        shapes = {
            "dense": (n_features, width),
            **dict.fromkeys(DIRECTIONS, (2 * width, 4 * width)),
        }
        self.weights = {}
        for name, shape in {**shapes, "output": (3 * width, 1)}.items():
            self.weights[name] = self._random.normal(0, shape[0] ** -0.5, shape).astype(
                np.float32
            )
            self.weights[f"{name}_bias"] = np.zeros(shape[1], np.float32)
        for direction in DIRECTIONS:
            # Set the forget gate bias to 1 so that the cell state is retained early in training.
            self.weights[f"{direction}_bias"][width : 2 * width] = 1

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]

    def _read(
        self, direction: str, dense: np.ndarray, offsets: np.ndarray, tape: list | None
    ) -> np.ndarray:
        width, states = self.width, np.empty_like(dense)
        state = cell = np.zeros((len(offsets) - 1, width), dense.dtype)
        for rows in _timestep_indices(offsets, direction):
            inputs = np.concatenate([dense[rows], state[: len(rows)]], axis=1)
            prev_cell = cell[: len(rows)]
            logits = self._layer(direction, inputs)
            gates = sigmoid(logits[:, : 3 * width])
            candidate = np.tanh(logits[:, 3 * width :])
            cell = (
                gates[:, :width] * candidate + gates[:, width : 2 * width] * prev_cell
            )
            cell_tanh = np.tanh(cell)
            states[rows] = state = gates[:, 2 * width :] * cell_tanh
            if tape is not None:
                tape.append((rows, inputs, prev_cell, gates, candidate, cell_tanh))
        return states

    def _hidden(
        self, features: np.ndarray, offsets: np.ndarray, tapes: dict[str, list]
    ) -> np.ndarray:
        dense = np.tanh(self._layer("dense", features))
        return np.hstack(
            [
                dense,
                *(
                    self._read(name, dense, offsets, tapes.get(name))
                    for name in DIRECTIONS
                ),
            ]
        )

    def chances(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row."""
        return sigmoid(self._layer("output", self._hidden(features, offsets, {})))[:, 0]

    def _unwind(
        self, direction: str, tape: list, d_states: np.ndarray, d_dense: np.ndarray
    ):
        """Backpropagate through time, accumulating gradients into ``d_dense`` in place.

        Returns the layer's inputs and the gradients of its pre-activations.
        """
        width = self.width
        all_inputs = []
        all_d_logits = []
        d_next_state, d_next_cell = np.zeros(
            (2, len(tape[0][0]), width), d_states.dtype
        )
        for rows, inputs, prev_cell, gates, candidate, cell_tanh in reversed(tape):
            d_state = d_states[rows] + d_next_state[: len(rows)]
            d_cell = (
                d_state * gates[:, 2 * width :] * (1 - cell_tanh**2)
                + d_next_cell[: len(rows)]
            )
            d_logits = np.concatenate(
                [
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_state * cell_tanh,
                    d_cell * gates[:, :width],
                ],
                axis=1,
            )
            d_logits[:, : 3 * width] *= gates * (1 - gates)
            d_logits[:, 3 * width :] *= 1 - candidate**2
            d_inputs = d_logits @ self.weights[direction].T
            d_dense[rows] += d_inputs[:, :width]
            d_next_state[: len(rows)] = d_inputs[:, width:]
            d_next_cell[: len(rows)] = d_cell * gates[:, width : 2 * width]
            all_inputs.append(inputs)
            all_d_logits.append(d_logits)
        return np.vstack(all_inputs), np.vstack(all_d_logits)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the summed cross-entropy loss. Rows labelled NaN only provide context."""
        tapes = {direction: [] for direction in DIRECTIONS}
        hidden = self._hidden(features, offsets, tapes)
        errors = np.nan_to_num(sigmoid(self._layer("output", hidden)) - labels[:, None])
        d_dense, *d_lstm_outputs = np.hsplit(errors @ self.weights["output"].T, 3)
        layers = {"output": (hidden, errors)}
        for direction, grad in zip(DIRECTIONS, d_lstm_outputs, strict=True):
            layers[direction] = self._unwind(direction, tapes[direction], grad, d_dense)
        layers["dense"] = features, d_dense * (1 - hidden[:, : self.width] ** 2)
        gradients = {name: inputs.T @ grad for name, (inputs, grad) in layers.items()}
        return gradients | {
            f"{name}_bias": grad.sum(axis=0) for name, (_, grad) in layers.items()
        }

    def fit(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]], epochs: int
    ) -> None:
        """Train on non-empty ``(features, labels)`` sequences using Adam, with linear learning rate decay to zero."""
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        order = np.concatenate(
            [self._random.permutation(len(examples)) for _ in range(epochs)]
        )
        for step, start in enumerate(range(0, len(order), BATCH_SEQUENCES), 1):
            batch = [examples[idx] for idx in order[start : start + BATCH_SEQUENCES]]
            features, labels = zip(*batch, strict=True)
            offsets = sizes_to_offsets(np.array([len(sequence) for sequence in labels]))
            step_size = (
                LEARNING_RATE
                * (1 - start / len(order))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                np.vstack(features), offsets, np.concatenate(labels)
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                    + WEIGHT_DECAY * self.weights[name]
                )
                self.weights[name] -= step_size * update
