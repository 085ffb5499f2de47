"""A small bidirectional LSTM in NumPy that gives every step of a sequence a yes or a no."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from millwright.llm.arrays import lengths_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]


def init_weights(
    features: int, random: np.random.Generator, width: int = 48
) -> Weights:
    """A dense layer of `width`, an LSTM of half that in each direction, and a readout of both."""
    hidden = width // 2
    weights = {
        "embed": random.normal(0, 0.1, (features, width)),
        "embed_bias": np.zeros(width),
        "input": random.normal(0, width**-0.5, (2, width, 4 * hidden)),
        "recurrent": random.normal(0, 0.5 * hidden**-0.5, (2, hidden, 4 * hidden)),
        "gate_bias": np.zeros((2, 1, 4 * hidden)),
        "readout": random.normal(0, 0.1, width + 2 * hidden),
        "readout_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Pass:
    """One run over sequences that are laid end to end in the rows of `features`.

    The rows are regrouped by time step, longest sequence first. A step is then one matrix product
    over the sequences that are still running, in both directions, and nothing is padded.
    """

    def __init__(
        self, weights: Weights, features: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._weights, self._features = weights, features
        longest_first = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        time = np.repeat(np.arange(len(running)), running)
        sequence = longest_first[concat_ranges(0 * running, running)]
        bounds = lengths_to_offsets(lengths)
        self._rows = np.stack(
            [bounds[sequence] + time, bounds[sequence + 1] - 1 - time]
        )
        self._steps = list(pairwise(lengths_to_offsets(running).tolist()))

        self._embedded = np.maximum(
            features @ weights["embed"] + weights["embed_bias"], 0
        )
        inputs = self._embedded[self._rows] @ weights["input"] + weights["gate_bias"]
        size = weights["recurrent"].shape[1]
        outputs = np.empty((2, len(features), size), features.dtype)
        hidden = cell = np.zeros((2, len(lengths), size), features.dtype)
        self._trace = []
        for start, stop in self._steps:
            hidden_before = hidden[:, : stop - start]
            cell_before = cell[:, : stop - start]
            drive = inputs[:, start:stop] + hidden_before @ weights["recurrent"]
            gates = _sigmoid(drive[..., size:])
            fresh = np.tanh(drive[..., :size])
            admit = gates[..., :size]
            keep = gates[..., size:-size]
            show = gates[..., -size:]
            cell = keep * cell_before + admit * fresh
            squashed = np.tanh(cell)
            hidden = outputs[:, start:stop] = show * squashed
            self._trace.append(
                (hidden_before, cell_before, fresh, admit, keep, show, squashed)
            )
        self._joined = np.hstack([self._embedded, *self._by_row(outputs)])
        self.logits = self._joined @ weights["readout"] + weights["readout_bias"]

    def _by_row(self, by_step: np.ndarray) -> np.ndarray:
        by_row = np.empty_like(by_step)
        by_row[[[0], [1]], self._rows] = by_step
        return by_row

    def gradients(self, labels: np.ndarray) -> Weights:
        """The gradients of the mean cross-entropy, by backpropagation through time."""
        weights = self._weights
        width = self._embedded.shape[1]
        error = (_sigmoid(self.logits) - labels) / len(labels)
        d_outputs = error[self._rows, None] * weights["readout"][width:].reshape(
            2, 1, -1
        )
        d_drives, hiddens = [], []
        d_hidden_after = d_cell_after = d_outputs[:, :0]
        for (start, stop), step in zip(reversed(self._steps), reversed(self._trace)):
            hidden_before, cell_before, fresh, admit, keep, show, squashed = step
            d_hidden = d_outputs[:, start:stop]
            d_hidden[:, : d_hidden_after.shape[1]] += d_hidden_after
            d_cell = d_hidden * show * (1 - squashed**2)
            d_cell[:, : d_cell_after.shape[1]] += d_cell_after
            parts = (
                d_cell * admit * (1 - fresh**2),
                d_cell * fresh * admit * (1 - admit),
                d_cell * cell_before * keep * (1 - keep),
                d_hidden * squashed * show * (1 - show),
            )
            d_drives.append(np.concatenate(parts, axis=2))
            hiddens.append(hidden_before)
            d_hidden_after = d_drives[-1] @ weights["recurrent"].mT
            d_cell_after = d_cell * keep
        d_drive = np.concatenate(d_drives[::-1], axis=1)
        d_embedded = self._by_row(d_drive @ weights["input"].mT).sum(axis=0)
        d_embedded += np.outer(error, weights["readout"][:width])
        d_embedded *= self._embedded > 0
        return {
            "embed": self._features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": self._embedded[self._rows].mT @ d_drive,
            "recurrent": np.concatenate(hiddens[::-1], axis=1).mT @ d_drive,
            "gate_bias": d_drive.sum(axis=1, keepdims=True),
            "readout": self._joined.T @ error,
            "readout_bias": error.sum(keepdims=True),
        }


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    steps: int,
    seed: int,
    batch_size: int = 16,
    rate: float = 0.01,
    decay: float = 0.1,
) -> Weights:
    """Train on (features, labels) sequences with AdamW, at a rate that falls to zero."""
    random = np.random.default_rng(seed)
    weights = init_weights(examples[0][0].shape[1], random)
    means = {name: np.zeros_like(values) for name, values in weights.items()}
    squares = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        features, labels = zip(
            *(examples[i] for i in random.choice(len(examples), batch_size))
        )
        lengths = np.array([len(sequence) for sequence in labels])
        run = Pass(weights, np.concatenate(features, dtype=np.float32), lengths)
        for name, gradient in run.gradients(np.concatenate(labels)).items():
            means[name] += 0.1 * (gradient - means[name])
            squares[name] += 0.01 * (gradient**2 - squares[name])
            spread = np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-6
            change = means[name] / (1 - 0.9**step) / spread + decay * weights[name]
            weights[name] -= rate * (1 - (step - 1) / steps) * change
    return weights
