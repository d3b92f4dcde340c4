"""Document quality classifier: kernel ridge regression over text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht 2007) approximate the Gaussian kernel with a fixed-size linear
model. Its normal equations are sums over rows, so every labelled document is used and only one small
matrix is collected. Isotonic regression then maps ridge scores to the fraction of high-quality documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg

from tillhouse.llm import arrays
from tillhouse.llm.frames import skew_join, sum_vectors
from tillhouse.llm.texts import Texts, map_texts
from tillhouse.operators.expand import with_pushdown_barrier
from tillhouse.sources.scratch import store

# Byte classes whose relative frequencies are used as features. Each byte gets the first matching class.
_BYTE_CLASS_PATTERNS = {
    "lower_case": rb"[a-z\x80-\xFF]",
    "upper_case": rb"[A-Z]",
    "digits": rb"[0-9]",
    "line_breaks": rb"\n",
    "spaces": rb"\s",
    "punctuation": rb"[.,;:'\"()-]",
    "symbols": rb"[\x00-\x7F]",
}
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(_BYTE_CLASS_PATTERNS.values())
        if re.match(pattern, bytes([value]))
    )
    for value in range(256)
)
FEATURE_NAMES = (
    *_BYTE_CLASS_PATTERNS,
    "words",
    "word_length",
    "short_words",
    "repeated_words",
    "stutters",
    "repeated_word_pairs",
)

# Ridge scores are calibrated on this grid; the labels 0 and 1 lie well inside it.
_SCORE_GRID = np.linspace(-0.5, 1.5, 1025)
_BATCH_ROWS = 2048


def extract_features(texts: Texts) -> np.ndarray:
    """Return one row per text, in `FEATURE_NAMES` order. Counts and lengths are log-scaled; the rest are ratios."""
    n_texts, words = len(texts), texts.words()
    doc_indices = arrays.lengths_to_run_ids(words.counts)
    lengths = words.stops - words.starts
    hashes = texts.hashes(words.starts, words.stops)
    class_bins = np.repeat(
        np.arange(n_texts) * len(_BYTE_CLASS_PATTERNS), texts.lengths
    )
    class_bins += np.frombuffer(texts.data.translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(
        class_bins, minlength=n_texts * len(_BYTE_CLASS_PATTERNS)
    ).reshape(n_texts, -1)

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, n_texts) / np.maximum(words.counts, 1)

    def duplicate_ratio(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        keys = np.sort(indices << 46 | (values >> 18).view(np.int64))
        return mean_per_word(keys[~arrays.run_start_mask(keys)] >> 46)

    bigram_ends = np.flatnonzero(~arrays.run_start_mask(doc_indices))
    return np.column_stack(
        [
            class_counts / np.maximum(texts.lengths, 1)[:, None],
            np.log1p(words.counts),
            np.log1p(mean_per_word(doc_indices, lengths)),
            mean_per_word(doc_indices[lengths <= 3]),
            duplicate_ratio(doc_indices, hashes),
            mean_per_word(
                doc_indices[bigram_ends[hashes[bigram_ends] == hashes[bigram_ends - 1]]]
            ),
            duplicate_ratio(
                doc_indices[bigram_ends],
                arrays.mix(hashes[bigram_ends - 1]) ^ hashes[bigram_ends],
            ),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of standardised inputs, whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, std: np.ndarray, waves: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        directions = np.random.default_rng(seed).standard_normal((len(mean), waves))
        return cls(mean, directions / (bandwidth * std[:, None]))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        phases = (features - self.centre) @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` fitted to mean-centred labels, and a monotonic calibration curve from scores to probabilities."""

    features: FourierFeatures
    mean_label: float
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self) -> Column:
        """Return the probability that `text` is high quality. No other column affects the score."""

        def predict_proba(texts: Texts) -> pa.Array:
            features = extract_features(texts)
            batches = np.split(features, range(_BATCH_ROWS, len(features), _BATCH_ROWS))
            ridge_scores = self.mean_label + np.concatenate(
                [self.features(batch) @ self.weights for batch in batches]
            )
            # Round off floating-point noise, which varies with a row's position in the matrix product.
            return pa.array(np.interp(ridge_scores, *self.curve).round(6))

        return map_texts(predict_proba, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    waves: int = 192,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all documents that have a row in `labels` (doc_id, quality from 0 to 1).

    `bandwidth` is the kernel width in standard deviations. Calibration uses exact leave-one-out scores
    derived from the same normal equations, so it needs no separate holdout set.

    Null ids and null labels are dropped, and multiple labels for one id are averaged. Duplicate
    documents are counted each time. If no document is labelled, every text scores 1.
    """
    n_features = len(FEATURE_NAMES)
    n_components = 2 * waves
    features_col = map_texts(
        lambda t: arrays.lists([n_features] * len(t), extract_features(t).ravel()),
        "array<double>",
    )
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    train_df = store(
        skew_join(
            docs.select("doc_id", features_col.alias("statistics")),
            doc_labels,
            ["doc_id"],
        )
    )

    def compute_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for features, targets in _iter_training_batches(batch):
            yield np.concatenate(
                [
                    [len(features), targets.sum()],
                    features.sum(axis=0),
                    (features**2).sum(axis=0),
                ]
            )

    sums = sum_vectors(train_df, compute_moments, 2 + 2 * n_features)
    mean_label, mean, mean_squares = np.split(
        sums[1:] / max(sums[0], 1), [1, 1 + n_features]
    )
    # Floor the standard deviation so that a near-constant training feature cannot dominate the distances.
    std = np.sqrt(np.maximum(mean_squares - mean**2, 0.03**2))
    feature_map = FourierFeatures.draw(mean, std, waves, bandwidth, seed)
    if not sums[0]:
        return QualityModel(
            feature_map, 1.0, np.zeros(n_components), (np.ones(1), np.ones(1))
        )

    def compute_normal_equations(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for features, targets in _iter_training_batches(batch):
            mapped = feature_map(features)
            yield (mapped.T @ np.column_stack([mapped, targets - mean_label])).ravel()

    equations = sum_vectors(
        train_df, compute_normal_equations, n_components * (n_components + 1)
    ).reshape(n_components, n_components + 1)
    inverse = np.linalg.inv(
        equations[:, :n_components] + l2_penalty * np.eye(n_components)
    )
    weights = inverse @ equations[:, n_components]

    def compute_calibration_bins(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for features, targets in _iter_training_batches(batch):
            mapped = feature_map(features)
            leverage = ((mapped @ inverse) * mapped).sum(axis=1)
            loo_scores = targets - (targets - mean_label - mapped @ weights) / (
                1 - leverage
            )
            bins = np.searchsorted((_SCORE_GRID[1:] + _SCORE_GRID[:-1]) / 2, loo_scores)
            yield np.concatenate(
                [
                    np.bincount(bins, row_weights, len(_SCORE_GRID))
                    for row_weights in (None, targets)
                ]
            )

    counts, label_sums = sum_vectors(
        train_df, compute_calibration_bins, 2 * len(_SCORE_GRID)
    ).reshape(2, -1)
    nonempty = counts > 0
    return QualityModel(
        feature_map,
        mean_label.item(),
        weights,
        (_SCORE_GRID[nonempty], fit_isotonic(label_sums[nonempty], counts[nonempty])),
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality_score` column ranging from 0 to 1.

    Null texts are treated as empty, identical texts get the same score, and long texts are never
    truncated. Empty input gives an empty result.
    """
    return with_pushdown_barrier(docs, "quality_score", model.score())


def fit_isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the non-decreasing values closest to `sums / counts`, using the pool adjacent violators algorithm."""
    pools = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals, weights, pool_sizes = np.array(pools).T
    return np.repeat(totals / weights, pool_sizes.astype(int))


def _iter_training_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(batch), _BATCH_ROWS):
        chunk = batch.slice(start, _BATCH_ROWS)
        yield chunk["statistics"].flatten().to_numpy().reshape(len(chunk), -1), chunk[
            "label"
        ].to_numpy()
