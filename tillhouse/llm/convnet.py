"""A small convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014): hashed word embeddings, filters of several widths, k-max pooling and a logistic output.

Max pooling propagates gradients to very few positions in a document, so a randomly initialised network would
rarely find the few informative words in a long text. Two embedding channels are therefore initialised with
the label log odds of each word and each word prefix, estimated from the training documents.
"""

import io
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.tasks import split_by_bytes
from tillhouse.llm.texts import Texts, make_byte_mask

TEXT_BATCH_BYTES = 256 << 10
WINDOWS_PER_BATCH = 1 << 16
STEM_BYTES = 6

_SEPARATORS = make_byte_mask(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    :param peaks: the k in k-max pooling, i.e. the number of top activations kept per filter. This distinguishes
        one isolated word from several occurrences.
    :param runner_up_decay: weight decay for the pooled activations after the maximum, so that one strongly
        predictive word is enough unless negative training documents also contain such words.
    :param max_embeddings: caps the embedding table, and so the model size. Words are hashed into 2**32 buckets,
        and only buckets seen in multiple training documents are eligible. All others map to the zero vector.
    :param steps: the minimum number of gradient steps, for small samples where ``epochs`` would give too few.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    peaks: int = 3
    runner_up_decay: float = 0.02
    max_embeddings: int = 1 << 19
    epochs: int = 2
    steps: int = 300
    batch_documents: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash buckets (even for the full word, odd for its prefix) and each text's word count."""
    words = Texts.of(pc.utf8_lower(texts)).words(_SEPARATORS)
    buckets = np.stack([words.hashes(), words.hashes(STEM_BYTES)], axis=1) >> np.uint64(
        33
    )
    return 2 * buckets.astype(np.uint32) + np.arange(2, dtype=np.uint32), words.counts


def _adjusted_log_odds(
    positive: np.ndarray, negative: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each word's smoothed log odds relative to the base rate, minus one standard error.

    The result is clipped at 0 and is near 0 for most words.
    """
    positive = np.maximum(positive, 0) + 4 * base_rate
    negative = np.maximum(negative, 0) + 4 * (1 - base_rate)
    log_odds = np.log(positive / negative) - np.log(base_rate / (1 - base_rate))
    return np.maximum(log_odds - np.sqrt(1 / positive + 1 / negative), 0)


@dataclass
class ConvNet:
    """A binary text CNN. Row ``i`` of ``embeddings`` embeds ``buckets[i]``; the extra last row is the zero vector."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "ConvNet":
        return cls(**np.load(io.BytesIO(content)))

    @cached_property
    def _bucket_index(self) -> pd.Index:
        return pd.Index(self.buckets)

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        return (
            self._bucket_index.get_indexer(buckets.ravel())
            .astype(np.int32)
            .reshape(-1, 2)
        )

    def _padded(
        self, input_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text with zero vectors so no window spans two texts. Return the padded ids and window offsets."""
        offsets = lengths_to_offsets(counts + self._width)
        padded = np.full((offsets[-1] + self._width - 1, 2), -1, np.int32)
        padded[concat_ranges(offsets[:-1] + self._width, counts)] = input_ids
        return padded, offsets

    def _vectors(self, input_ids: np.ndarray) -> np.ndarray:
        return self.embeddings.take(input_ids[:, 0], axis=0) + self.embeddings.take(
            input_ids[:, 1], axis=0
        )

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        spans = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), self.filters.shape[1]
        )
        return np.ascontiguousarray(spans[:: vectors.shape[1]])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation. Null texts are scored as empty."""
        buckets, counts = _hash_words(texts)
        input_ids, offsets = self._padded(self._rows(buckets), counts)
        pooled = np.full((len(counts), *self.weights.shape), -np.inf, np.float32)
        for start in range(0, offsets[-1], WINDOWS_PER_BATCH):
            windows = self._windows(
                self._vectors(
                    input_ids[start : start + WINDOWS_PER_BATCH + self._width - 1]
                )
            )
            activations = self.filters @ windows.T
            bounds = np.clip(offsets - start, 0, len(windows))
            for i in np.flatnonzero(np.diff(bounds)):
                candidates = np.concatenate(
                    [pooled[i], activations[:, bounds[i] : bounds[i + 1]]], axis=1
                )
                pooled[i] = self._pool(candidates)[1]
        return self._output(pooled)[1]

    def _pool(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of each filter's top-k activations. Modifies ``activations`` in place."""
        filter_ids = np.arange(len(activations))
        positions = np.empty(self.weights.shape, int)
        values = np.empty(self.weights.shape)
        for rank in range(self.weights.shape[1]):
            positions[:, rank] = max_positions = activations.argmax(axis=1)
            values[:, rank], activations[filter_ids, max_positions] = (
                activations[filter_ids, max_positions],
                -np.inf,
            )
        return positions, values

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias[:, None], 0)
        return hidden, sigmoid((hidden * self.weights).sum(axis=(1, 2)) + self.bias)

    def gradients(self, vectors: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
        """Compute the gradients of the mean log loss.

        Return the dense parameter gradients by name, the positions in ``vectors`` selected by pooling, and the
        gradients at those positions.
        """
        windows = self._windows(vectors)
        activations = np.split(self.filters @ windows.T, offsets[1:-1], axis=1)
        top_indices, pooled = map(np.array, zip(*map(self._pool, activations)))
        top_indices += offsets[:-1, None, None]
        hidden, scores = self._output(pooled)
        logit_grads = (scores - labels) / len(labels)
        pooled_grads = logit_grads[:, None, None] * self.weights * (hidden > 0)
        dense_grads = {
            "filters": np.einsum("dfp,dfpw->fw", pooled_grads, windows[top_indices]),
            "filter_bias": pooled_grads.sum(axis=(0, 2)),
            "weights": np.tensordot(logit_grads, hidden, 1),
            "bias": logit_grads.sum(keepdims=True),
        }
        positions = (top_indices[..., None] + np.arange(self._width)).ravel()
        return (
            dense_grads,
            positions,
            (pooled_grads[..., None] * self.filters[:, None]).reshape(
                len(positions), -1
            ),
        )

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ConvNet":
        """Train on texts labelled 0 or 1. If either class is missing, the model predicts the smoothed base rate."""
        rng = np.random.default_rng(config.seed)
        documents = [
            document
            for buckets, counts in map(
                _hash_words, split_by_bytes(texts, TEXT_BATCH_BYTES)
            )
            for document in np.split(buckets, lengths_to_offsets(counts)[1:-1])
        ]
        network, filter_mask = cls._untrained(
            _select_frequent_buckets(documents, config.max_embeddings), config, rng
        )
        base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
        network.bias[:] = np.log(base_rate / (1 - base_rate))
        if 0 < labels.sum() < len(labels):
            for i, buckets in enumerate(documents):
                documents[i] = network._rows(buckets)
            loo_correction = network._start_from_evidence(documents, labels, base_rate)
            network._descend(
                documents, labels, loo_correction, filter_mask, config, rng
            )
        else:
            network.weights[:] = 0
        return network

    @classmethod
    def _untrained(
        cls, buckets: np.ndarray, config: TrainingConfig, rng: np.random.Generator
    ):
        """Return a randomly initialised network and a mask that restricts each filter to its own width."""
        embeddings = rng.normal(0, 0.01, (len(buckets) + 1, config.dimensions)).astype(
            np.float32
        )
        embeddings[-1] = 0
        widths = np.repeat(config.widths, config.filters_per_width)
        filters = rng.normal(0, 0.1, (len(widths), max(widths), config.dimensions))
        filters[:, :, :2] = rng.uniform(0, 1, filters[:, :, :2].shape)
        filter_mask = np.repeat(
            np.arange(max(widths)) < widths[:, None], config.dimensions, axis=1
        )
        filters = (filters.reshape(filter_mask.shape) * filter_mask).astype(np.float32)
        weights = np.full((len(widths), config.peaks), 0.1 / config.peaks)
        return (
            cls(
                buckets,
                embeddings,
                filters,
                np.zeros(len(widths)),
                weights,
                np.zeros(1),
            ),
            filter_mask,
        )

    def _start_from_evidence(
        self, documents: list[np.ndarray], labels: np.ndarray, base_rate: float
    ) -> np.ndarray:
        """Initialise the log-odds channels. Return the leave-one-out (LOO) correction by label and embedding row.

        Training subtracts each document's own contribution to avoid target leakage, so the document looks as an
        unseen one would at inference time.
        """
        doc_freqs = np.zeros((2, len(self.embeddings)))
        for input_ids, label in zip(documents, labels):
            doc_freqs[label, input_ids.ravel()] += 1
        negative, positive = doc_freqs[:, :-1]
        log_odds = _adjusted_log_odds(positive, negative, base_rate)
        self.embeddings[np.arange(len(self.buckets)), self.buckets % 2] = log_odds
        loo_log_odds = [
            _adjusted_log_odds(positive, negative - 1, base_rate),
            _adjusted_log_odds(positive - 1, negative, base_rate),
        ]
        return np.pad(log_odds - loo_log_odds, [(0, 0), (0, 1)]).astype(np.float32)

    def _descend(
        self,
        documents,
        labels,
        loo_correction,
        filter_mask,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        """Train on mini-batches with linear learning rate decay: Adam for dense parameters, SGD for embeddings."""
        batch_size = min(config.batch_documents, len(documents))
        steps = max(config.steps, config.epochs * len(documents) // batch_size)
        order = np.concatenate(
            [
                rng.permutation(len(documents))
                for _ in range(steps * batch_size // len(documents) + 1)
            ]
        )
        # Lower the learning rate when a small sample needs extra epochs, so the embeddings do not overfit.
        embedding_lr = (
            config.embedding_rate
            * config.epochs
            * len(documents)
            / (steps * batch_size)
        )
        first_moments, second_moments = {}, {}
        for step in range(steps):
            batch, lr_scale = (
                order[step * batch_size : (step + 1) * batch_size],
                1 - step / steps,
            )
            counts = np.array([len(documents[i]) for i in batch])
            input_ids, offsets = self._padded(
                np.concatenate([documents[i] for i in batch]), counts
            )
            vectors = self._vectors(input_ids)
            position_labels = np.repeat(labels[batch], np.diff(offsets))
            vectors[: offsets[-1], :2] -= loo_correction[
                position_labels[:, None], input_ids[: offsets[-1]]
            ]
            dense_grads, positions, vector_grads = self.gradients(
                vectors, offsets, labels[batch]
            )
            dense_grads["filters"] *= filter_mask
            dense_grads["weights"][:, 1:] += (
                config.runner_up_decay * self.weights[:, 1:]
            )
            for name, gradient in dense_grads.items():
                first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
                second_moments[name] = (
                    0.99 * second_moments.get(name, 0) + 0.01 * gradient**2
                )
                parameter = getattr(self, name)
                parameter -= (
                    2
                    * lr_scale
                    * config.learning_rate
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
            updates = (lr_scale * embedding_lr * vector_grads).astype(np.float32)
            np.subtract.at(self.embeddings, input_ids[positions], updates[:, None])
            self.embeddings[-1] = 0


def _select_frequent_buckets(documents: list[np.ndarray], limit: int) -> np.ndarray:
    """Return the top ``limit`` buckets by document frequency, among those that occur in at least two documents."""
    doc_buckets = np.concatenate(
        [
            np.zeros(0, np.uint32),
            *(pd.unique(document.ravel()) for document in documents),
        ]
    )
    buckets, doc_freqs = np.unique(doc_buckets, return_counts=True)
    top_indices = np.argsort(-doc_freqs, kind="stable")[:limit]
    return buckets[top_indices[doc_freqs[top_indices] > 1]]
