"""A chain of linear text classifiers, each using earlier models' probabilities as extra features.

In-sample predictions are overly optimistic, so downstream models would give them too much weight.
To avoid this leakage, they are trained on out-of-fold predictions (Read et al., 2009; Wolpert,
1992). Inference uses each category's model trained on all folds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanpanel.llm.batches import split_words, value_counts
from spanpanel.llm.logistic import SparseRows, fit_logistic, sigmoid

FEATURE_BITS = 21
FEATURES = 1 << FEATURE_BITS
STEM_BYTES = (4, 5, 6, 7)

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_NOT_SYMBOLS = bytes(
    value for value in range(256) if chr(value) not in "!#$%&*+=?@^_|~"
)
_OTHER_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7F]+"
# G-test critical value for feature selection (p = 0.001).
# A stricter threshold drops words from languages with few training examples.
_SIGNIFICANCE_THRESHOLD = 10.8
# Weight of each training row relative to the regularization penalty.
_SAMPLE_WEIGHT = 100.0
# Pseudocount added to each text's word count to smooth term frequencies.
_PRIOR_WORDS = 100


def text_features(texts: pa.Array) -> SparseRows:
    """Compute square-root term frequencies for lowercased words, word stems and symbols.

    Stems let inflected and compound forms share features. The square root keeps one repeated word
    from outweighing several distinct ones. Frequencies are smoothed towards zero, so a single
    occurrence in a short text counts for less than the same frequency in a long one.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    words = split_words(normalized, _SEPARATORS)
    rows = np.arange(len(texts), dtype=np.uint64) << FEATURE_BITS
    word_rows = np.repeat(rows, words.counts)
    keys = [word_rows | words.hashes >> (64 - FEATURE_BITS)]
    for size in STEM_BYTES:
        keys.append(
            (word_rows | words.stems(size) >> (64 - FEATURE_BITS))[
                words.lengths >= size
            ]
        )
    symbols = [
        text.translate(None, _NOT_SYMBOLS)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    symbol_codes = np.frombuffer(b"".join(symbols), np.uint8)
    keys.append(
        np.repeat(rows, [len(row_symbols) for row_symbols in symbols]) | symbol_codes
    )
    unique_keys, counts = value_counts(np.concatenate(keys).view(np.int64))
    rows = unique_keys >> FEATURE_BITS
    values = np.sqrt(counts / (words.counts + _PRIOR_WORDS)[rows])
    return SparseRows(
        rows, unique_keys & (FEATURES - 1), values, (len(texts), FEATURES)
    )


@dataclass(frozen=True)
class CategoryModel:
    """Model for one category. ``context`` holds the bias, then one weight per earlier category."""

    features: np.ndarray
    weights: np.ndarray
    context: np.ndarray

    def dense_weights(self) -> np.ndarray:
        """Return the weights as a dense vector over all features."""
        dense = np.zeros(FEATURES, dtype=np.float32)
        dense[self.features] = self.weights
        return dense


def predict_chain(
    models: Sequence[CategoryModel], weights: Sequence[np.ndarray], features: SparseRows
) -> list[np.ndarray]:
    """Predict each category's probabilities in chain order from the models and dense weights."""
    context = [np.ones(features.shape[0])]
    for model, dense_weights in zip(models, weights):
        context.append(sigmoid(features.times(dense_weights) + model.context @ context))
    return context[1:]


def fit_chain(
    batches: Sequence[SparseRows], labels: np.ndarray, folds: np.ndarray
) -> list[CategoryModel]:
    """Fit one model per column of ``labels``, whose values are 0, 1 or NaN (unlabelled).

    ``batches`` holds the features of consecutive rows, and ``folds`` assigns each row to a fold.
    """
    models, context = [], np.ones((len(labels), 1))
    for target in labels.T:
        has_label = ~np.isnan(target)
        models.append(_fit_category_model(batches, context, target == 1, has_label)[0])
        if len(models) < labels.shape[1]:
            out_of_fold = np.zeros(len(labels))
            for fold in np.unique(folds):
                _, probs = _fit_category_model(
                    batches, context, target == 1, has_label & (folds != fold)
                )
                out_of_fold[folds == fold] = probs[folds == fold]
            context = np.column_stack([context, out_of_fold])
    return models


def _fit_category_model(
    batches: Sequence[SparseRows],
    context: np.ndarray,
    positive: np.ndarray,
    is_train: np.ndarray,
) -> tuple[CategoryModel, np.ndarray]:
    """Fit a model on the ``is_train`` rows and return it with its probabilities for all rows."""
    offsets = np.cumsum([0, *(batch.shape[0] for batch in batches)])
    selected, ratios = _select_features(
        batches, offsets, positive & is_train, ~positive & is_train
    )
    feature_to_column = np.full(FEATURES, -1, dtype=np.int32)
    feature_to_column[selected] = np.arange(len(selected))
    entries = [SparseRows.of(np.zeros((0, 0)))[:3]]
    for batch, offset in zip(batches, offsets):
        idx = np.flatnonzero(feature_to_column[batch.columns] >= 0)
        columns = feature_to_column[batch.columns[idx]]
        entries.append(
            (batch.rows[idx] + offset, columns, batch.values[idx] * ratios[columns])
        )
    reduced = SparseRows(
        *map(np.concatenate, zip(*entries)), (len(is_train), len(selected))
    )
    matrix = reduced.beside(SparseRows.of(context))
    weights = fit_logistic(
        matrix, positive, is_train * _SAMPLE_WEIGHT, np.zeros(matrix.shape[1])
    )
    model = CategoryModel(
        selected, weights[: len(selected)] * ratios, weights[len(selected) :]
    )
    return model, sigmoid(matrix.times(weights))


def _select_features(
    batches: Sequence[SparseRows],
    offsets: np.ndarray,
    positive: np.ndarray,
    negative: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly more frequent in positive rows, and their log-count ratios.

    Scaling by this ratio lets a rare but predictive word get a large weight from few examples (Wang
    and Manning, 2012). Features associated with the negative class are excluded so that benign text
    cannot offset positive evidence.
    """
    doc_counts = np.zeros((2, FEATURES), dtype=np.int32)
    for batch, offset in zip(batches, offsets):
        for counts, class_mask in zip(doc_counts, (positive, negative)):
            np.add.at(
                counts, batch.columns[class_mask[offset:][batch.rows]], np.int32(1)
            )
    candidates = np.flatnonzero(doc_counts[0])
    sizes = np.array([[positive.sum()], [negative.sum()]]) + 1.0
    observed = doc_counts[:, candidates] + sizes / sizes.sum()
    rates = observed / sizes
    pooled = observed.sum(axis=0) / sizes.sum()
    kl_div = rates * np.log(rates / pooled) + (1 - rates) * np.log(
        (1 - rates) / (1 - pooled)
    )
    selected = (2 * (sizes * kl_div).sum(axis=0) > _SIGNIFICANCE_THRESHOLD) & (
        rates[0] > rates[1]
    )
    return candidates[selected], np.log(rates[0] / rates[1])[selected]
