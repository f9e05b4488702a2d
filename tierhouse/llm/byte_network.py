"""A small byte-level convolutional network with multiple filter widths, max pooling and softmax."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tierhouse.llm.batches import lengths_to_offsets

# This byte never occurs in valid UTF-8, so it can pad a text's last window.
PADDING = 0xFF
_WINDOWS_PER_STEP = 512


@dataclass(frozen=True)
class Training:
    """Network architecture and training hyperparameters."""

    widths: Sequence[int] = (1, 2, 3, 4)
    filters_per_width: int = 16
    window: int = 64
    steps: int = 800
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN with weights ``kernels[tap, byte, filter]``. Narrower filters have zeros in their trailing taps."""

    window: int
    kernels: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pair_tables(self) -> np.ndarray:
        """Precompute the summed weights of adjacent taps for all byte pairs, halving the number of lookups."""
        pairs = self.kernels[0::2, :, None] + self.kernels[1::2, None, :]
        return pairs.reshape(len(pairs), 256 * 256, -1)

    def classify(
        self, data: np.ndarray, offsets: np.ndarray, pair_tables: np.ndarray
    ) -> np.ndarray:
        """Predict class probabilities for each of the concatenated texts from the mean logits of its windows.

        Windows are weighted by the number of bytes they cover. Empty texts get a uniform distribution.
        """
        sizes = np.diff(offsets)
        window_counts = -(-sizes // self.window)
        text_ids = np.repeat(np.arange(len(sizes)), window_counts)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - lengths_to_offsets(window_counts)[text_ids])
            * self.window
        )
        logit_sums = np.zeros((len(sizes), len(self.output_bias)))
        for i in range(0, len(text_ids), _WINDOWS_PER_STEP):
            batch_text_ids = text_ids[i : i + _WINDOWS_PER_STEP]
            batch_starts = starts[i : i + _WINDOWS_PER_STEP]
            text_ends = offsets[batch_text_ids + 1]
            _, logits = self.head(
                self._pool(self.cut(data, batch_starts, text_ends), pair_tables)
            )
            np.add.at(
                logit_sums,
                batch_text_ids,
                logits * np.minimum(text_ends - batch_starts, self.window)[:, None],
            )
        return _softmax(logit_sums / np.maximum(sizes, 1)[:, None])

    def cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Extract padded byte windows indexed by ``[position, window]``. Windows overlap so no n-gram is missed."""
        indices = starts + np.arange(self.window + len(self.kernels) - 1)[:, None]
        return np.where(
            indices < ends, data.take(indices, mode="clip"), PADDING
        ).astype(np.intp)

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and logits for pooled windows."""
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, features @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients for the kernels, filter bias, output weights and output bias."""
        responses = sum(
            kernel[windows[tap : tap + self.window]]
            for tap, kernel in enumerate(self.kernels)
        )
        max_positions = responses.argmax(axis=0)
        features, logits = self.head(
            np.take_along_axis(responses, max_positions[None], axis=0)[0]
        )
        rows, filters = np.indices(max_positions.shape)
        logit_grad = (_softmax(logits) - np.eye(logits.shape[1])[labels]) / len(labels)
        pooled_grad = logit_grad @ self.output.T * (features > 0)
        # Max pooling propagates a filter's gradient only to the bytes at its argmax position.
        kernel_grad = np.zeros(self.kernels.shape)
        for tap, tap_grad in enumerate(kernel_grad):
            np.add.at(
                tap_grad, (windows[max_positions + tap, rows], filters), pooled_grad
            )
        return [
            kernel_grad,
            pooled_grad.sum(axis=0),
            features.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _pool(self, windows: np.ndarray, pair_tables: np.ndarray) -> np.ndarray:
        pairs = windows[:-1] * 256 + windows[1:]
        pooled = np.full(
            (windows.shape[1], len(self.filter_bias)), -np.inf, pair_tables.dtype
        )
        for position in range(self.window):
            response = pair_tables[0].take(pairs[position], axis=0)
            for step in range(1, len(pair_tables)):
                response += pair_tables[step].take(pairs[position + 2 * step], axis=0)
            np.maximum(pooled, response, out=pooled)
        return pooled


def train_network(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, config: Training
) -> ByteNetwork:
    """Train a network with Adam on random windows of non-empty texts, using class-balanced sampling."""
    rng = np.random.default_rng(config.seed)
    n_classes = labels.max() + 1
    widths = np.repeat(config.widths, config.filters_per_width)
    tap_mask = (np.arange(widths.max() + widths.max() % 2)[:, None] < widths)[
        :, None, :
    ]
    weights = [
        (rng.normal(0, 0.1, (len(tap_mask), 256, len(widths))) * tap_mask).astype(
            np.float32
        ),
        np.zeros(len(widths), np.float32),
        rng.normal(0, 0.1, (len(widths), n_classes)).astype(np.float32),
        np.zeros(n_classes, np.float32),
    ]
    network = ByteNetwork(config.window, *weights)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )

    shape = config.steps, config.batch
    text_ids = rng.choice(
        len(labels), shape, p=1 / (np.bincount(labels)[labels] * n_classes)
    )
    # Truncate about a quarter of the windows to mimic short texts and the final window of a text.
    lengths = np.minimum(
        rng.integers(4, 4 * config.window, shape), np.diff(offsets)[text_ids]
    )
    starts = rng.integers(
        offsets[text_ids],
        offsets[text_ids + 1] - np.minimum(lengths, config.window),
        endpoint=True,
    )
    ends = np.minimum(starts + lengths, offsets[text_ids + 1])
    for step in range(config.steps):
        grads = network.gradients(
            network.cut(data, starts[step], ends[step]), labels[text_ids[step]]
        )
        grads[0] *= tap_mask
        learning_rate = config.learning_rate * (1 - step / config.steps)
        learning_rate *= (1 - 0.999 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
