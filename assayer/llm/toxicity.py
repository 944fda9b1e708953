"""Tag toxic spans with a linear-chain conditional random field (CRF).

Each word is tagged clean or toxic. Unary potentials come from the lowercased word and its prefixes,
and transition weights couple adjacent tags. The CRF is trained on word-level tags, either taken
from annotated spans or inferred from document-level labels. Document labels are also used to
calibrate how many isolated toxic words a text can contain and still be classified as clean.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, coalesce, lit

from assayer.llm.chain import compute_marginals
from assayer.llm.samples import SampleLimit, labelled_sample
from assayer.llm.words import (
    ALPHANUMERIC,
    Words,
    split_batch_by_bytes,
    change_mask,
    hash_ngrams,
    lists_of,
    map_texts,
    find_marked_runs,
    select_texts,
)

# Minimum marginal probability for a word to be part of a toxic span.
SPAN_THRESHOLD = 0.5
# Marginals below this are not accumulated; otherwise any sufficiently long text would score as toxic.
EVIDENCE_FLOOR = 0.2

# Character slice for each feature type: the whole word and three prefixes.
_FEATURE_SLICES = ((0, None), (0, 4), (0, 5), (0, 7))
_STEPS = 300
_STEP_WORDS = 16_384
_LEARNING_RATE = 1.0
_PENALTY = 1e-3
_MIN_WEIGHT = 0.05
# Toxic-to-clean odds ratio that a word or stem must exceed to be considered significant.
_MIN_TOXIC_ODDS_RATIO = 10
# Tolerance search grid: toxic words allowed per text, plus an allowance per word of the text.
_PER_TEXT = np.linspace(0, 3, 31)
_PER_WORD = (0.0, 0.001, 0.002, 0.004, 0.008)
# An observed tag acts as a hard constraint: it shifts the potential enough to rule out the other tag.
_CLEAN = np.int8(-1)
_OPEN = np.int8(0)
_TOXIC = np.int8(1)
_HARD_TAG_SCORE = 100.0
_TAGGED_SCHEMA = "doc_id long, score double, spans array<struct<start long, end long, probability double>>"


class Tolerance(NamedTuple):
    """The toxic word count at which a text's score is halved: ``per_text + per_word * n_words``."""

    per_text: float = 0.0
    per_word: float = 0.0


class _Evidence(NamedTuple):
    """Per-text probability of any toxic word, expected toxic word count and total word count."""

    chance: np.ndarray
    expected: np.ndarray
    n_words: np.ndarray

    def scores(self, tolerance: Tolerance) -> np.ndarray:
        """Return the probabilities, discounted for texts whose toxic word count is within tolerance."""
        allowed_count = tolerance.per_text + tolerance.per_word * self.n_words
        return self.chance / (
            1 + (allowed_count / np.maximum(self.expected, EVIDENCE_FLOOR)) ** 4
        )


class ToxicityModel(NamedTuple):
    """CRF parameters (values and weights per feature type, bias, transitions) and a tolerance."""

    features: list[pa.Array]
    weights: list[np.ndarray]
    bias: float
    transitions: np.ndarray
    tolerance: Tolerance = Tolerance()

    def word_marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being toxic, given its full text."""
        vocabulary, codes = words.vocabulary()
        scores = np.full(len(vocabulary), self.bias)
        for values, known_values, weights in zip(
            _extract_features(vocabulary), self.features, self.weights
        ):
            scores += np.append(weights, 0.0)[
                pc.index_in(values, known_values).fill_null(-1).to_numpy()
            ]
        is_start = change_mask(np.repeat(np.arange(len(words.counts)), words.counts))
        return compute_marginals(scores[codes], self.transitions, is_start)[0]


def fit_from_spans(
    docs: DataFrame, limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``limit``, of texts annotated with toxic ``spans``.

    A span has zero-based ``start`` and ``end`` character offsets and tags every word it overlaps.
    An empty list marks a clean text; rows with a null list are ignored.
    """
    labels = docs.select("doc_id", (array_size("spans") > 0).alias("toxic"))
    sample = labelled_sample(docs, labels, "toxic", limit, "spans")
    tags = [_spans_to_tags(chunk) for chunk in split_batch_by_bytes(sample)]
    return _fit_crf(
        *_encode_sample(sample), np.concatenate([np.zeros(0, np.int8), *tags])
    )


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limit: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``limit``, of documents labelled 0 or 1 in ``label_col``.

    The tolerance is tuned to best reproduce those labels. If there are no toxic examples, the model
    classifies everything as clean.
    """
    sample = labelled_sample(docs, labels, label_col, limit)
    vocabulary, codes, rows = _encode_sample(sample)
    is_toxic = sample["label"].to_numpy() == 1
    is_original = _is_original(codes, rows, len(is_toxic))[rows]
    tags = _infer_word_tags(vocabulary, codes[is_original], rows[is_original], is_toxic)
    model = _fit_crf(
        vocabulary, codes, rows, np.where(is_toxic[rows], tags[codes], _CLEAN)
    )
    return (
        model._replace(tolerance=_fit_tolerance(model, sample))
        if model.features
        else model
    )


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for each row's full text.

    The score is the probability that at least one word reaching ``EVIDENCE_FLOOR`` is toxic, or the
    maximum marginal if none reaches it, discounted by the model's :class:`Tolerance`. Each span has
    zero-based, end-exclusive character offsets and its maximum marginal; spans are reported even
    within tolerance. Null, empty and wordless texts score 0. Duplicate rows produce identical
    output, and rows with a null id are dropped. Does not shuffle.
    """

    def tag_batch(batch: pa.RecordBatch) -> list:
        words = Words(batch["text"], ALPHANUMERIC)
        marginals = model.word_marginals(words)
        first, stop = find_marked_runs(marginals >= SPAN_THRESHOLD, words.bounds)
        rows = words.text_of(first)
        start, end = _byte_to_char_offsets(
            words, np.stack([words.starts[first], words.ends[stop - 1]]), rows
        )
        span_probs = np.maximum.reduceat(marginals, first)
        spans = lists_of(len(batch), rows, start=start, end=end, probability=span_probs)
        return [
            batch["doc_id"],
            _aggregate_evidence(words, marginals).scores(model.tolerance),
            spans,
        ]

    return map_texts(select_texts(docs), tag_batch, _TAGGED_SCHEMA)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the :func:`tag_toxicity` score as a column expression, for filtering without a join."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_evidence(texts, model).scores(model.tolerance))

    return score(coalesce(text, lit("")))


def _compute_evidence(texts: pa.Array, model: ToxicityModel) -> _Evidence:
    parts = [np.zeros((len(_Evidence._fields), 0))]
    for chunk in split_batch_by_bytes(pa.record_batch([texts], ["text"])):
        words = Words(chunk["text"], ALPHANUMERIC)
        parts.append(np.stack(_aggregate_evidence(words, model.word_marginals(words))))
    return _Evidence(*np.hstack(parts))


def _aggregate_evidence(words: Words, marginals: np.ndarray) -> _Evidence:
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    max_marginal = np.zeros(len(words.counts))
    clean_prob = np.ones(len(words.counts))
    np.maximum.at(max_marginal, rows, marginals)
    meets_floor = marginals >= EVIDENCE_FLOOR
    np.multiply.at(clean_prob, rows[meets_floor], 1 - marginals[meets_floor])
    expected_count = np.bincount(
        rows[meets_floor], marginals[meets_floor], len(words.counts)
    )
    return _Evidence(
        np.maximum(max_marginal, 1 - clean_prob), expected_count, words.counts
    )


def _fit_tolerance(model: ToxicityModel, sample: pa.RecordBatch) -> Tolerance:
    """Grid-search for the fewest errors, breaking ties by lowest ``per_word``, then median ``per_text``."""
    evidence = _compute_evidence(sample["text"], model)
    is_toxic = sample["label"].to_numpy() == 1
    grid = [
        Tolerance(float(per_text), per_word)
        for per_word in _PER_WORD
        for per_text in _PER_TEXT
    ]
    costs = [
        (np.sum((evidence.scores(tol) >= 0.5) != is_toxic), tol.per_word)
        for tol in grid
    ]
    best = [tol for tol, cost in zip(grid, costs) if cost == min(costs)]
    return best[len(best) // 2]


def _byte_to_char_offsets(
    words: Words, byte_offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within a batch to character offsets within each text."""
    continuations = np.flatnonzero(words.data >> 6 == 0b10)
    text_starts = words.offsets[rows]
    extra_bytes = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, text_starts
    )
    return byte_offsets - text_starts - extra_bytes


def _extract_features(words: pa.Array) -> Iterator[pa.Array]:
    lowercased = pc.utf8_lower(words.cast(pa.string()))
    return (
        pc.utf8_slice_codeunits(lowercased, start, stop)
        for start, stop in _FEATURE_SLICES
    )


def _encode_sample(sample: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary, and the vocabulary index and row index of each word."""
    word_arrays = [pa.array([], pa.string())]
    counts = [np.zeros(0, np.int64)]
    for chunk in split_batch_by_bytes(sample):
        words = Words(chunk["text"], ALPHANUMERIC)
        word_arrays.append(pc.utf8_lower(words.spelled().cast(pa.string())))
        counts.append(words.counts)
    encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), np.concatenate(counts))
    return encoded.dictionary, encoded.indices.to_numpy(), rows


def _spans_to_tags(batch: pa.RecordBatch) -> np.ndarray:
    words = Words(batch["text"], ALPHANUMERIC)
    rows = words.text_of(np.arange(len(words)))
    starts, ends = _byte_to_char_offsets(
        words, np.stack([words.starts, words.ends]), rows
    )
    is_toxic = np.zeros(len(words), bool)
    for first, stop, spans in zip(
        words.bounds, words.bounds[1:], batch["spans"].to_pylist()
    ):
        for span in spans:
            if span and None not in (span["start"], span["end"]):
                doc_slice = slice(first, stop)
                is_toxic[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                    span["start"] < ends[doc_slice]
                )
    return np.where(is_toxic, _TOXIC, _CLEAN)


def _is_original(codes: np.ndarray, rows: np.ndarray, n_texts: int) -> np.ndarray:
    """Flag texts that are not near-duplicates of earlier ones. Duplicates can make any word look toxic."""
    shingles = hash_ngrams(codes.astype(np.uint64), 5)
    sampled = np.flatnonzero(shingles % np.uint64(4) == 0)
    _, first_idx, inverse = np.unique(
        shingles[sampled], return_index=True, return_inverse=True
    )
    doc_idx = rows[sampled]
    return (
        np.bincount(
            doc_idx, np.where(doc_idx[first_idx][inverse] == doc_idx, 1, -1), n_texts
        )
        >= 0
    )


def _infer_word_tags(
    vocabulary: pa.Array, codes: np.ndarray, rows: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Infer the tag to assign to each vocabulary word when it occurs in a toxic text.

    A word is toxic if it is significantly associated with toxic texts, has a high noisy-OR
    probability, or meets weaker thresholds on both. Inflections too rare to be significant are toxic
    if their stem is. Any other word is clean if it occurs in a clean text, and unlabelled otherwise.
    """
    n_words = len(vocabulary)
    if is_toxic[rows].all() or not is_toxic[rows].any():
        return np.full(n_words, _CLEAN)
    pairs = np.sort(rows.astype(np.int64) * n_words + codes)
    doc_idx, word_idx = np.divmod(pairs[change_mask(pairs)], n_words)
    doc_freq = np.bincount(word_idx, minlength=n_words)
    doc_idx, word_idx = doc_idx[is_toxic[doc_idx]], word_idx[is_toxic[doc_idx]]
    toxic_freq = np.bincount(word_idx, minlength=n_words)

    prior = len(word_idx) / doc_freq.sum()
    probs = _fit_noisy_or(doc_idx, word_idx, doc_freq)
    flagged = (
        _false_positive_bound(toxic_freq, doc_freq, prior)
        < np.where(probs > 0.05, 10, 0.1)
    ) | (probs > 0.5)
    _, *prefixes = _extract_features(vocabulary)
    for values in prefixes:
        stems = values.dictionary_encode().indices.to_numpy()
        significant = (
            _false_positive_bound(
                np.bincount(stems, toxic_freq), np.bincount(stems, doc_freq), prior
            )
            < 0.1
        )
        flagged |= significant[stems] & (toxic_freq > prior * doc_freq)
    return np.select([flagged, toxic_freq == doc_freq], [_TOXIC, _OPEN], _CLEAN)


def _false_positive_bound(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, prior: float
) -> np.ndarray:
    """Return a Chernoff bound on the number of words that would reach this toxic rate by chance.

    The bound is infinite unless a word's odds exceed ``_MIN_TOXIC_ODDS_RATIO`` times the prior odds.
    """
    classes = ((toxic_freq, prior), (doc_freq - toxic_freq, 1 - prior))
    divergence = sum(
        n * np.log(np.maximum(n, 1) / (rate * np.maximum(doc_freq, 1)))
        for n, rate in classes
    )
    has_high_odds = (
        toxic_freq * (1 - prior)
        > _MIN_TOXIC_ODDS_RATIO * (doc_freq - toxic_freq) * prior
    )
    return np.where(has_high_odds, np.exp(-divergence) * len(doc_freq), np.inf)


def _fit_noisy_or(
    doc_idx: np.ndarray, word_idx: np.ndarray, doc_freq: np.ndarray
) -> np.ndarray:
    """Estimate each word's probability of making a text toxic from (toxic text, word) pairs.

    In a noisy-OR model, any word in a text can trigger its label. Expectation-maximisation divides
    responsibility for each toxic text, so words that only co-occur with an insult are explained away.
    """
    word_probs = np.full(len(doc_freq), 1e-3)
    for _ in range(40):
        doc_probs = 1 - 0.999 * np.exp(
            np.bincount(doc_idx, np.log1p(-word_probs)[word_idx])
        )
        # Smooth with a pseudocount of one clean text per word to avoid overfitting rare words.
        word_probs = (
            word_probs
            * np.bincount(word_idx, 1 / doc_probs[doc_idx], len(word_probs))
            / (doc_freq + 1)
        )
    return word_probs


def _fit_crf(
    vocabulary: pa.Array, codes: np.ndarray, rows: np.ndarray, tags: np.ndarray
) -> ToxicityModel:
    """Maximise the regularised conditional likelihood with AdaGrad, marginalising over unknown tags."""
    if _TOXIC not in tags:
        return ToxicityModel([], [], -_HARD_TAG_SCORE, np.zeros((2, 2)))
    features = [values.dictionary_encode() for values in _extract_features(vocabulary)]
    # Parameter vector layout: four transitions, the bias, then the weights of each feature type.
    offsets = np.cumsum([5, *(len(feature.dictionary) for feature in features)])
    feature_idx = [
        feature.indices.to_numpy() + offset
        for feature, offset in zip(features, offsets)
    ]
    weight_idx = np.stack([np.full(len(vocabulary), 4), *feature_idx])
    weights = np.zeros(offsets[-1])
    grad_sq_sum = np.ones(offsets[-1])
    weights[4] = np.log(np.mean(tags == _TOXIC))

    starts = range(0, len(codes), _STEP_WORDS)
    for step in range(max(_STEPS, len(starts))):
        batch = slice(
            starts[step % len(starts)], starts[step % len(starts)] + _STEP_WORDS
        )
        active = weight_idx[:, codes[batch]]
        is_start = change_mask(rows[batch])
        scores = weights[active].sum(axis=0)
        transitions = weights[:4].reshape(2, 2)
        marginals, expected = compute_marginals(scores, transitions, is_start)
        targets, observed = compute_marginals(
            scores + _HARD_TAG_SCORE * tags[batch], transitions, is_start
        )
        gradient = np.bincount(
            active.ravel(), np.tile(marginals - targets, len(active)), len(weights)
        )
        gradient[:4] = (expected - observed).ravel()
        nonzero = np.flatnonzero(gradient)
        gradient = gradient[nonzero] + _PENALTY * weights[nonzero]
        grad_sq_sum[nonzero] += gradient**2
        weights[nonzero] -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[nonzero])

    feature_weights = np.split(weights, offsets)[1:-1]
    keep_masks = [np.abs(values) >= _MIN_WEIGHT for values in feature_weights]
    return ToxicityModel(
        [
            feature.dictionary.filter(mask)
            for feature, mask in zip(features, keep_masks)
        ],
        [values[mask] for values, mask in zip(feature_weights, keep_masks)],
        float(weights[4]),
        weights[:4].reshape(2, 2),
    )
