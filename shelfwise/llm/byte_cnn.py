"""A small convolutional network that classifies fixed-length windows of bytes.

Convolutions of several widths over one-hot bytes are followed by global max pooling and a softmax
layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014). On one-hot input, a
convolution reduces to one table lookup per filter position.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PAD_BYTE = ord(" ")

# Small enough for a batch's feature maps to fit in the CPU cache.
_WINDOWS_PER_BATCH = 16


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 32
    steps: int = 500
    batch: int = 48
    learning_rate: float = 0.02
    seed: int = 0


@dataclass
class ByteCnn:
    """Byte-level CNN. ``filters[k][j, byte]`` holds the k-th width's weights at filter offset j."""

    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls, texts: Sequence[bytes], labels: np.ndarray, settings: NetworkSettings
    ) -> "ByteCnn":
        """Train with Adam on random crops, with class-balanced sampling of labels (0, 1, ...).

        Crop lengths vary so that the network also learns to classify short texts.
        """
        rng = np.random.default_rng(settings.seed)
        class_counts = np.bincount(labels)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [
            init_weights(width, 256, settings.filters_per_width)
            for width in settings.widths
        ]
        weights = init_weights(
            len(filters) * settings.filters_per_width, len(class_counts)
        )
        network = cls(filters, weights, np.zeros(len(class_counts), np.float32))
        optimizer = _Adam([*network.filters, network.weights, network.bias])
        sample_probs = 1 / (class_counts[labels] * len(class_counts))
        batches = rng.choice(
            len(texts), (settings.steps, settings.batch), p=sample_probs
        )
        for step, batch in enumerate(batches):
            windows = np.array(
                [_random_crop(texts[i], settings.window, rng) for i in batch]
            )
            learning_rate = settings.learning_rate * (1 - step / settings.steps)
            optimizer.descend(network.gradients(windows, labels[batch]), learning_rate)
        return network

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class logits per byte window."""
        pooled = np.empty((len(windows), len(self.weights)), self.weights.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch] = np.hstack(
                [r.max(axis=0) for r in self._responses(windows[batch])]
            )
        # Unlike BLAS, einsum's rounding does not depend on a window's position in the batch.
        return np.einsum("wf,fc->wc", pooled.clip(min=0), self.weights) + self.bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy with respect to filters, weights and bias."""
        feature_maps = self._responses(windows)
        rows = np.arange(len(windows))
        hidden = np.hstack(
            [feature_map.max(axis=0) for feature_map in feature_maps]
        ).clip(min=0)
        logit_grad = softmax(hidden @ self.weights + self.bias)
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        pool_grads = np.hsplit(
            (logit_grad @ self.weights.T) * (hidden > 0), len(self.filters)
        )
        filter_grads = [np.zeros_like(table) for table in self.filters]
        for grad, feature_map, pool_grad in zip(
            filter_grads, feature_maps, pool_grads, strict=True
        ):
            max_indices = feature_map.argmax(axis=0)
            columns = np.arange(pool_grad.shape[1])
            for offset, table in enumerate(grad):
                np.add.at(
                    table,
                    (windows[rows[:, None], max_indices + offset], columns),
                    pool_grad,
                )
        return [*filter_grads, hidden.T @ logit_grad, logit_grad.sum(axis=0)]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, indexed by (position, window, filter)."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for tables in self.filters:
            n_positions = len(by_position) - len(tables) + 1
            total = tables[0].take(by_position[:n_positions], axis=0)
            for offset in range(1, len(tables)):
                total += tables[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
            feature_maps.append(total)
        return feature_maps


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _random_crop(text: bytes, window: int, rng: np.random.Generator) -> np.ndarray:
    length = min(
        int(rng.integers(window // 16 + 1, window * 3 // 2)), window, len(text)
    )
    start = rng.integers(len(text) - length + 1)
    return np.frombuffer(text[start : start + length].ljust(window), np.uint8)


class _Adam:
    """Adam optimizer (Kingma and Ba) with the paper's defaults. Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._n_steps = 0

    def descend(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for (parameter, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            parameter -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
