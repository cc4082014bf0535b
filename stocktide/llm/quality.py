"""Text quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams from two feature families: up to two words, and up to three word
shapes. Each indicator is scaled by the log-count ratio of the two classes, and each family is L2-normalized, so that
neither text length nor the many word features outweigh the few shape features that identify low-quality text.

Scores depend only on the text. A null or empty text has no features and is scored from the bias alone.
"""

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import flag_run_starts, rolling_hashes
from stocktide.llm.blocks import block_slices, split_words
from stocktide.llm.columns import text_or_empty
from stocktide.llm.storage import stored

HASH_BITS = 20
MAX_NGRAM_LENGTHS = (2, 3)
NUM_FEATURE_FAMILIES = len(MAX_NGRAM_LENGTHS)
NUM_FEATURES = NUM_FEATURE_FAMILIES << HASH_BITS

MAX_EXAMPLES = 10_000
MAX_INDICATORS = 20_000_000
SVM_COST = 1.0
CALIBRATION_FOLDS = 3
MAX_EPOCHS = 50
TOLERANCE = 0.05


class QualityModel(NamedTuple):
    """A ratio and a weight per feature (16 MB for any corpus size). The score is the sigmoid of the scaled margin."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_indicators: int = MAX_INDICATORS,
) -> QualityModel:
    """Train on the full texts of a hash-based sample of the documents labeled 0 or 1 in `labels`.

    Training runs on the driver, with the sample capped at `max_examples` documents and `max_indicators` features in
    total. Null and conflicting labels are ignored, and rows are deduplicated by id. If no examples remain, every
    score is 0.5. Training is deterministic.
    """
    return fit_examples(
        *_sample_examples(docs, labels, label_col, max_examples, max_indicators)
    )


def fit_examples(examples: list[np.ndarray], is_positive: np.ndarray) -> QualityModel:
    """Fit on all examples and calibrate the margin using out-of-fold predictions."""
    margins = np.zeros(len(examples))
    folds = np.argsort(np.argsort(is_positive, stable=True)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        ratios, weights, bias = _fit_svm(
            list(compress(examples, folds != fold)), is_positive[folds != fold]
        )
        for holdout_index in np.flatnonzero(folds == fold):
            features = examples[holdout_index]
            margins[holdout_index] = (
                weights[features]
                @ _normalize_ratios(ratios, features, features >> HASH_BITS)
                + bias
            )
    slope, intercept = _calibrate(margins, is_positive)
    ratios, weights, bias = _fit_svm(examples, is_positive)
    return QualityModel(ratios, weights * slope, bias * slope + intercept)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the predicted probability that the label is 1. Requires no shuffle."""
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents that score at least `threshold`."""
    return docs.filter(_score(docs, model) >= threshold)


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    features: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with hinge loss on sparse (indices, values) vectors, following Hsieh et al., 2008."""
    weights, bias = np.zeros(features), 0.0
    duals = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_update = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            gradient = signs[i] * (weights[indices] @ values + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[indices] += step * signs[i] * values
                bias += step * signs[i]
                max_update = max(max_update, abs(step) * hessian_diag[i])
        if max_update < TOLERANCE:
            break
    return weights, bias


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_indicators: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the features of each sampled document and a mask of the positive labels."""

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        feature_lists = []
        for block in block_slices(texts):
            rows, features = _extract_features(texts[block])
            offsets = np.searchsorted(rows, np.arange(len(texts[block]) + 1))
            feature_lists.append(
                pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            )
        return pa.concat_arrays(feature_lists)

    sort_key = F.struct(F.xxhash64("doc_id").alias("draw"), "doc_id")
    mean_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("vote"))
    )
    sampled_labels = (
        mean_labels.filter("vote IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .sort(sort_key)
        .limit(max_examples)
    )
    sample = stored(
        docs.select("doc_id", "text")
        .join(F.broadcast(stored(sampled_labels)), "doc_id")
        .withColumn("features", featurize(text_or_empty()))
        .groupBy("doc_id", "vote")
        .agg(F.max("features").alias("features"))
    )
    sizes = (
        sample.select("doc_id", F.size("features").alias("size"))
        .sort(sort_key)
        .toArrow()
    )
    train_ids = sizes.select(["doc_id"]).filter(
        sizes["size"].to_numpy().cumsum() <= max_indicators
    )
    table = (
        sample.join(F.broadcast(docs.sparkSession.createDataFrame(train_ids)), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    return [features.values.to_numpy() for features in table["features"]], table[
        "vote"
    ].to_numpy() == 1


def _fit_svm(examples: list[np.ndarray], is_positive: np.ndarray) -> QualityModel:
    ratios = _log_count_ratios(examples, is_positive)
    vectors = [
        (features, _normalize_ratios(ratios, features, features >> HASH_BITS))
        for features in examples
    ]
    weights, bias = dual_coordinate_descent(
        vectors, np.where(is_positive, 1.0, -1.0), SVM_COST, NUM_FEATURES
    )
    return QualityModel(ratios, weights.astype(np.float32), float(bias))


def _log_count_ratios(
    examples: list[np.ndarray], is_positive: np.ndarray
) -> np.ndarray:
    """Compute smoothed log-count ratios. One pseudocount is split by class size, so unseen features get 0."""
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for features, label in zip(examples, is_positive.astype(int)):
        counts[label, features] += 1
    class_sizes = np.maximum(np.bincount(is_positive, minlength=2), 1).astype(
        np.float32
    )
    log_freq_negative, log_freq_positive = np.log(
        counts / class_sizes[:, None] + 1 / class_sizes.sum()
    )
    return log_freq_positive - log_freq_negative


def _calibrate(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to smoothed labels with Newton's method, and return the slope and intercept."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design_matrix = np.column_stack((margins, np.ones_like(margins)))
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(design_matrix @ coefficients)
        damped_hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 0.1 * np.eye(2)
        coefficients -= np.linalg.solve(
            damped_hessian, design_matrix.T @ (probabilities - targets)
        )
    return float(coefficients[0]), float(coefficients[1])


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        ratios, weights, bias = broadcast_model.value
        margins = np.full(len(texts), bias)
        for block in block_slices(texts):
            rows, features = _extract_features(texts[block])
            values = _normalize_ratios(
                ratios, features, rows * NUM_FEATURE_FAMILIES + (features >> HASH_BITS)
            )
            margins[block] += np.bincount(
                rows, weights[features] * values, len(margins[block])
            )
        return pa.array(_logistic(margins))

    return quality_score(text_or_empty())


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, feature) pairs of the texts as two parallel arrays."""
    words = split_words(texts)
    repeats_previous = ~flag_run_starts(words.indexes, words.texts)
    families = (
        words.hashes()[words.indexes],
        _word_shapes(words.vocabulary)[words.indexes] * 2 + repeats_previous,
    )
    keys = []
    for family, (symbols, max_length) in enumerate(zip(families, MAX_NGRAM_LENGTHS)):
        prefixes = words.texts * NUM_FEATURES + (family << HASH_BITS)
        for length in range(1, max_length + 1):
            hash_buckets = (rolling_hashes(symbols, length) >> (64 - HASH_BITS)).view(
                np.int64
            )
            in_same_text = prefixes[: len(hash_buckets)] == prefixes[length - 1 :]
            keys.append((prefixes[: len(hash_buckets)] + hash_buckets)[in_same_text])
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[flag_run_starts(sorted_keys)]
    return distinct_keys // NUM_FEATURES, distinct_keys % NUM_FEATURES


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's first byte and last two bytes, mapping lowercase, uppercase and digits to one class each."""
    char_classes = np.arange(256, dtype=np.uint64)
    char_classes[ord("a") : ord("z") + 1] = char_classes[128:] = ord("a")
    char_classes[ord("A") : ord("Z") + 1] = ord("A")
    char_classes[ord("0") : ord("9") + 1] = ord("0")
    _, offsets, data = vocabulary.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(vocabulary) + 1)
    chars = np.frombuffer(data, np.uint8)
    first, last = bounds[:-1], bounds[1:] - 1
    return (
        char_classes[chars[first]] << 16
        | char_classes[chars[np.maximum(first, last - 1)]] << 8
        | char_classes[chars[last]]
    )


def _normalize_ratios(
    ratios: np.ndarray, features: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return the ratios of the given features, L2-normalized within each group."""
    values = ratios[features]
    norms = np.sqrt(np.bincount(groups, values * values)).astype(np.float32)
    return values / np.maximum(norms, 1e-9)[groups]


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
