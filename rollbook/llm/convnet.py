"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in numpy.

Each word is looked up in two hash tables, so words that collide in one still differ in the other.
Convolutional filters of several widths are applied to the embeddings, followed by global max
pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import group_bounds

_NUM_EMBEDDING_TABLES = 2
_PAD = 0
_WORDS_PER_CHUNK = 1 << 13

# Decay rates for the Adam optimizer's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.999


@dataclass(frozen=True)
class ConvNetConfig:
    """Network architecture and training hyperparameters."""

    table_bits: int = 19
    dimensions: int = 3
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.5
    weight_decay: float = 1e-4
    seed: int = 0


class ConvNet:
    """A binary text classifier. Before training, it predicts the positive rate for every text."""

    def __init__(self, config: ConvNetConfig, positive_rate: float) -> None:
        self.design = config
        self._random = np.random.default_rng(config.seed)
        self._reach = max(config.widths)
        self._depth = _NUM_EMBEDDING_TABLES * config.dimensions
        # All filters are padded to the maximum width, and a mask keeps the extra weights at zero.
        widths = np.repeat(config.widths, config.filters)
        self._mask = (
            np.arange(self._reach * self._depth) < widths[:, None] * self._depth
        )
        self.embeddings = np.zeros(
            (_NUM_EMBEDDING_TABLES << config.table_bits, config.dimensions), np.float32
        )
        self.filters = (
            self._random.normal(0, 0.3, self._mask.shape) * self._mask
        ).astype("f4")
        self.biases = np.full(len(widths), 0.01, np.float32)
        self.output = self._random.normal(0, 0.1, len(widths)).astype(np.float32)
        self.intercept = np.log([positive_rate / (1 - positive_rate)], dtype=np.float32)

    def scores(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text, given word hashes split at ``bounds``."""
        slots, text_ids = self._laid_out(words, bounds)
        maxima = np.full((len(self.biases), len(bounds) - 1), -np.inf, np.float32)
        for start in range(0, len(text_ids), _WORDS_PER_CHUNK):
            chunk_text_ids = text_ids[start : start + _WORDS_PER_CHUNK]
            feature_maps = (
                self.filters @ self._windows(slots[start:], len(chunk_text_ids)).T
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, group_bounds(chunk_text_ids)[:-1], axis=1
            )
            running_max = maxima[:, chunk_text_ids[0] : chunk_text_ids[-1] + 1]
            np.maximum(running_max, chunk_max, out=running_max)
        return self._head(maxima.T)[1]

    def fit(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, sample_weight: np.ndarray
    ) -> None:
        """Train on word hashes in class-balanced mini-batches. Both classes must be present.

        Each text is sampled, and contributes to the loss, in proportion to its ``sample_weight``.
        """
        self._seed_with_word_evidence(texts, labels, sample_weight)
        half_batch = self.design.batch_size // 2
        weights_by_class = [sample_weight * (labels == label) for label in (0, 1)]
        loss_weights = np.repeat(
            [w.sum() / sample_weight.sum() / half_batch for w in weights_by_class],
            half_batch,
        )
        sampling_probs = [w / w.sum() for w in weights_by_class]
        dense_params = [self.filters, self.biases, self.output, self.intercept]
        moments = [np.zeros((2, *param.shape), np.float32) for param in dense_params]
        for step in range(1, self.design.steps + 1):
            batch = np.concatenate(
                [self._random.choice(len(p), half_batch, p=p) for p in sampling_probs]
            )
            slots, grad_embeddings, gradients = self.gradients(
                [texts[i] for i in batch], labels[batch], loss_weights
            )
            lr_scale = 1 - (step - 1) / self.design.steps
            np.subtract.at(
                self.embeddings,
                slots,
                lr_scale * self.design.embedding_rate * grad_embeddings,
            )
            self.embeddings[_PAD] = 0
            for param_idx in (0, 2):
                gradients[param_idx] += (
                    self.design.weight_decay * dense_params[param_idx]
                )
            for param, gradient, state in zip(dense_params, gradients, moments):
                param -= (
                    lr_scale
                    * self.design.learning_rate
                    * _adam_step(state, gradient, step)
                )

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Compute the gradients of the weighted log loss.

        Returns the embedding slots, their gradients, and the gradients of the filters, biases,
        output and intercept. Gradients flow only through the window selected by max pooling.
        """
        bounds = np.cumsum([0, *map(len, texts)])
        slots, text_ids = self._laid_out(np.concatenate(texts), bounds)
        windows = self._windows(slots, len(text_ids))
        feature_maps = self.filters @ windows.T
        offsets = group_bounds(text_ids)
        max_idx = np.array(
            [
                a + feature_maps[:, a:b].argmax(axis=1)
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        pooled, scores = self._head(feature_maps[np.arange(len(self.biases)), max_idx])
        grad_logits = (scores - labels) * weights
        grad_maxima = grad_logits[:, None] * self.output * (pooled > 0)
        grad_filters = (
            np.einsum("tf,tfw->fw", grad_maxima, windows[max_idx]) * self._mask
        )
        grad_embeddings = (grad_maxima[:, :, None] * self.filters).reshape(
            -1, self.design.dimensions
        )
        active_slots = slots[max_idx[:, :, None] + np.arange(self._reach)].ravel()
        return (
            active_slots,
            grad_embeddings,
            [grad_filters, grad_maxima.sum(0), grad_logits @ pooled, grad_logits.sum()],
        )

    def _seed_with_word_evidence(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, sample_weight: np.ndarray
    ) -> None:
        """Initialize one embedding dimension from each slot's association with label 1.

        Max pooling passes a gradient to one window per text, so random initialization would be
        very slow to find the few discriminative words in long texts (cf. Li et al., 2017).
        """
        counts = np.zeros((2, len(self.embeddings)), np.float32)
        for words, label, weight in zip(texts, labels, sample_weight):
            counts[label, self._slots(words)] += weight
        positive_slots = np.flatnonzero(counts[1])
        (negative, positive), prior = counts[:, positive_slots], counts[1].sum() / max(
            counts.sum(), 1
        )
        prior = np.clip(prior, 1e-6, 1 - 1e-6)
        posterior = (positive + prior) / (positive + negative + 1)
        llr = positive * np.log(posterior / prior) + negative * np.log(
            (1 - posterior) / (1 - prior)
        )
        # Among n slots, some reach a log-likelihood ratio (LLR) of nearly log n by chance alone.
        confidence = _sigmoid(llr - 0.8 * np.log(max(len(positive_slots), 1)))
        self.embeddings[positive_slots, 0] = (
            confidence * np.maximum(posterior - prior, 0) / (1 - prior)
        )
        self.filters[:: self.design.filters, : self._depth : self.design.dimensions] = 1
        self.output[:: self.design.filters] = 3

    def _slots(self, words: np.ndarray) -> np.ndarray:
        """Return each word's row index in each embedding table, using half its hash per table."""
        rows = (
            words.view(np.uint32).reshape(-1, _NUM_EMBEDDING_TABLES)
            >> 32 - self.design.table_bits
        )
        return np.maximum(rows, _PAD + 1) + (
            np.arange(_NUM_EMBEDDING_TABLES) << self.design.table_bits
        )

    def _laid_out(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding slots with padding around each text, and each window's text index."""
        lengths = np.diff(bounds)
        text_ids = np.arange(len(lengths))
        slots = np.full(
            (len(words) + self._reach * (len(lengths) + 1), _NUM_EMBEDDING_TABLES), _PAD
        )
        positions = (
            np.arange(len(words)) + np.repeat(text_ids + 1, lengths) * self._reach - 1
        )
        slots[positions] = self._slots(words)
        return slots, np.repeat(text_ids, lengths + self._reach)

    def _windows(self, slots: np.ndarray, count: int) -> np.ndarray:
        """Return the embeddings of the first ``count`` windows, one row per window."""
        embedded = self.embeddings.take(
            slots[: count + self._reach - 1].ravel(), axis=0
        )
        views = np.lib.stride_tricks.sliding_window_view(
            embedded.ravel(), self._mask.shape[1]
        )
        return np.ascontiguousarray(views[:: self._depth])

    def _head(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(maxima + self.biases, 0).astype(np.float64)
        return pooled, _sigmoid(pooled @ self.output + self.intercept)


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    config: ConvNetConfig = ConvNetConfig(),
    sample_weight: np.ndarray | None = None,
) -> ConvNet:
    """Return a trained network. If either class is missing, it scores every text close to 0."""
    if len(np.unique(labels)) < 2:
        return ConvNet(config, 0.01)
    sample_weight = np.ones(len(labels)) if sample_weight is None else sample_weight
    network = ConvNet(config, np.average(labels, weights=sample_weight))
    network.fit(texts, labels, sample_weight)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _adam_step(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    for moment, decay, observed in zip(moments, _ADAM_BETAS, (gradient, gradient**2)):
        moment += (1 - decay) * (observed - moment)
    mean, mean_square = (
        moment / (1 - decay**step) for moment, decay in zip(moments, _ADAM_BETAS)
    )
    return mean / (np.sqrt(mean_square) + 1e-8)
