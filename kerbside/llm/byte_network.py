"""A small byte-level CNN with multiple kernel widths, max pooling and a softmax output.

Bytes are one-hot inputs, so a filter's activation is a sum of table lookups, one per byte it
covers. Windows are stored as matrix columns, which keeps every step a contiguous array operation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from kerbside.llm.descent import optimize_with_adam

# Convolution positions per window. A window includes a few extra bytes to cover the last position.
WINDOW = 128

_PADDING = 0
_TRAINING_BATCH = 96


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. ``filters`` holds one (width, 256, count) array per kernel width."""

    filters: tuple[np.ndarray, ...]
    output: np.ndarray
    bias: np.ndarray

    def windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one column of bytes per start offset, padded from the matching end offset on."""
        extra_bytes = max(len(bank) for bank in self.filters) - 1
        indices = starts + np.arange(WINDOW + extra_bytes)[:, None]
        return np.where(
            indices < ends, data.take(indices, mode="clip"), _PADDING
        ).astype(np.intp)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities, one row per window."""
        pooled = [
            _filter_activations(bank, windows).max(axis=0) for bank in self.filters
        ]
        return self._softmax(np.hstack(pooled))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients for the filters, output weights and bias."""
        activations = [_filter_activations(bank, windows) for bank in self.filters]
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        logit_grad = self._softmax(pooled)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        filter_grads = []
        pooled_grads = np.hsplit(logit_grad @ self.output.T, len(self.filters))
        for bank, activation, grad in zip(
            self.filters, activations, pooled_grads, strict=True
        ):
            # Max pooling backpropagates only through the position with the highest activation.
            offset = np.arange(len(bank))[:, None, None]
            inputs = windows[
                activation.argmax(axis=0) + offset, np.arange(len(labels))[:, None]
            ]
            filter_grads.append(np.zeros_like(bank))
            np.add.at(
                filter_grads[-1], (offset, inputs, np.arange(bank.shape[2])), grad
            )
        return [*filter_grads, pooled.T @ logit_grad, logit_grad.sum(axis=0)]


def _filter_activations(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return one filter bank's activations, with shape (positions, windows, filters)."""
    total = bank[0].take(windows[:WINDOW], axis=0, mode="clip")
    for offset in range(1, len(bank)):
        total += bank[offset].take(
            windows[offset : offset + WINDOW], axis=0, mode="clip"
        )
    return total


def train_network(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    *,
    widths: Sequence[int],
    filters: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train on random windows of the texts delimited by ``offsets``, with one label per text.

    Most windows are randomly truncated so that the network also learns to classify short texts.
    """
    rng = np.random.default_rng(seed)
    num_classes = labels.max() + 1

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.05, shape).astype(np.float32)

    banks = tuple(init_weights(width, 256, filters) for width in widths)
    network = ByteNetwork(
        banks,
        init_weights(len(widths) * filters, num_classes),
        init_weights(num_classes),
    )

    def compute_gradients() -> list[np.ndarray]:
        text_idx = rng.integers(len(labels), size=_TRAINING_BATCH)
        max_length = (2 * WINDOW * rng.random(_TRAINING_BATCH) ** 2).astype(int) + 4
        length = np.minimum(max_length, offsets[text_idx + 1] - offsets[text_idx])
        start = rng.integers(
            offsets[text_idx], offsets[text_idx + 1] - length, endpoint=True
        )
        return network.gradients(
            network.windows(data, start, start + length), labels[text_idx]
        )

    optimize_with_adam(
        [*banks, network.output, network.bias],
        compute_gradients,
        steps=steps,
        rate=0.03,
    )
    return network
