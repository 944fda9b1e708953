"""Text quality scoring with a small byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk passes through a 1D convolution, max pooling
and a hidden layer, and the resulting features are averaged over all chunks to predict a single
probability. Byte inputs need no tokenizer and work for any language.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assayer.llm.samples import SampleLimit, labelled_sample
from assayer.llm.words import (
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    ranges,
    select_texts,
)

CHUNK_BYTES = 128
FILTER_BYTES = 4
N_FILTERS = 24
N_HIDDEN = 16

# Chunks overlap so that every filter-width byte sequence is fully contained in at least one chunk.
_STRIDE = CHUNK_BYTES - 2 * FILTER_BYTES
# Pads texts that are shorter than one chunk.
_PADDING_ID = 256
# Number of chunks convolved at once, sized so that the activations fit in the CPU cache.
_TILE_CHUNKS = 48

_STEP_TEXTS, _STEP_CHUNKS = 32, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class QualityModel(NamedTuple):
    """Network weights. ``filters[position, byte]`` is a byte's contribution to each activation."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve bytes of shape (position, chunk) into activations (position, chunk, filter)."""
        n_positions = len(chunks) - len(self.filters) + 1
        activations = self.filters[0].take(chunks[:n_positions], axis=0)
        for offset in range(1, len(self.filters)):
            activations += self.filters[offset].take(
                chunks[offset : offset + n_positions], axis=0
            )
        return activations

    def features(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the hidden layer to each chunk's max-pooled activations."""
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def probability(self, mean_features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, given the mean features of a text's chunks."""
        return 0.5 + 0.5 * np.tanh((mean_features @ self.output + self.output_bias) / 2)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks = _Chunks(texts)
        chunk_indices = np.arange(chunks.bounds[-1])
        tiles = np.split(chunk_indices, chunk_indices[_TILE_CHUNKS::_TILE_CHUNKS])
        pooled = np.concatenate(
            [self.responses(chunks.read(tile)).max(axis=0) for tile in tiles]
        )
        feature_sums = np.add.reduceat(
            self.features(pooled.astype(np.float64)), chunks.bounds[:-1]
        )
        return self.probability(feature_sums / chunks.counts[:, None])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_limit: SampleLimit = SampleLimit(),
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Train the network with Adam on documents labelled 0 or 1, sampled up to ``sample_limit``.

    Both classes are weighted equally. Without any usable label, the model scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, label_column, sample_limit)
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if not len(sample):
        return model
    chunks = _Chunks(sample["text"])
    targets = sample["label"].to_numpy()
    sample_weights = 1 / np.bincount(targets)[targets]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows = rng.choice(
            len(targets), _STEP_TEXTS, p=sample_weights / sample_weights.sum()
        )
        chunk_offsets = rng.integers(
            chunks.counts[rows, None], size=(_STEP_TEXTS, _STEP_CHUNKS)
        )
        batch = chunks.read((chunks.bounds[rows, None] + chunk_offsets).ravel())
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        gradients = _compute_gradients(model, batch, targets[rows])
        for weights, gradient, moment1, moment2 in zip(
            model, gradients, first_moments, second_moments
        ):
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient**2 - moment2)
            update = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    A null or empty text is scored as one chunk of padding. Duplicate rows get the same score, and
    rows with a null id are dropped. Requires no shuffle.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], model.score(batch["text"])]

    return map_texts(select_texts(docs), score_batch, "doc_id long, score double")


class _Chunks:
    """Chunks indexed consecutively across texts. Each text's last chunk is aligned to its end."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_bytes(texts)
        self._symbols = np.append(data, np.int16(_PADDING_ID))
        last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = -(-last_start // _STRIDE) + 1
        self.bounds = lengths_to_offsets(self.counts)
        rows = np.repeat(np.arange(len(texts)), self.counts)
        starts = ranges(np.zeros_like(self.counts), self.counts) * _STRIDE
        self._starts = offsets[rows] + np.minimum(starts, last_start[rows])
        self._text_ends = offsets[rows + 1]

    def read(self, indices: np.ndarray) -> np.ndarray:
        """Return the padded byte ids of the given chunks, with shape (position, chunk)."""
        positions = self._starts[indices] + np.arange(CHUNK_BYTES)[:, None]
        return self._symbols[
            np.where(positions < self._text_ends[indices], positions, -1)
        ].astype(np.intp)


def _init_model(rng: np.random.Generator) -> QualityModel:
    """Initialize random weights so that max-pooled activations on varied text are close to zero."""
    filters = rng.normal(-0.55, 0.5, (FILTER_BYTES, _PADDING_ID + 1, N_FILTERS)).astype(
        np.float32
    )
    hidden = rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN))
    return QualityModel(
        filters, hidden, np.zeros(N_HIDDEN), np.zeros(N_HIDDEN), np.zeros(1)
    )


def _compute_gradients(
    model: QualityModel, chunks: np.ndarray, targets: np.ndarray
) -> QualityModel:
    """Backpropagate the mean log loss. Each target must have the same number of consecutive chunks."""
    activations = model.responses(chunks)
    pooled = activations.max(axis=0)
    features = model.features(pooled)
    chunks_per_text = len(features) // len(targets)
    mean_features = features.reshape(len(targets), chunks_per_text, -1).mean(axis=1)

    grad_output = (model.probability(mean_features) - targets) / len(targets)
    grad_hidden = (
        np.repeat(grad_output / chunks_per_text, chunks_per_text)[:, None]
        * model.output
        * (1 - features**2)
    )
    grad_pooled = (grad_hidden @ model.hidden.T).ravel()
    # Max pooling passes the gradient only to the bytes at each filter's maximum activation.
    max_positions, (_, n_symbols, n_filters) = (activations == pooled).argmax(
        axis=0
    ), model.filters.shape
    grad_filters = np.empty_like(model.filters)
    for offset in range(len(grad_filters)):
        flat_indices = (
            chunks[max_positions + offset, np.arange(len(max_positions))[:, None]]
            * n_filters
        )
        flat_indices = (flat_indices + np.arange(n_filters)).ravel()
        grad_filters[offset] = np.bincount(
            flat_indices, grad_pooled, n_symbols * n_filters
        ).reshape(n_symbols, -1)
    return QualityModel(
        grad_filters,
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_output @ mean_features,
        grad_output.sum(keepdims=True),
    )
