"""A text classifier: logistic regression on hashed word and character n-grams, with calibrated probabilities.

Each feature is the square root of a hash bucket's n-gram count divided by the text length in characters. Spark selects
the buckets most correlated with the label, and the regression is fitted on those, using a bounded sample of the
labelled documents. One model is fitted per cross-validation fold. The models are averaged and calibrated on their
out-of-fold predictions, so every example is used for both training and calibration.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, greatest, lit, struct, xxhash64

from marginbook.llm.arrays import (
    batch_udf,
    code_points,
    random_at,
    to_list_array,
    slice_batch,
)
from marginbook.llm.documents import sanitize_text
from marginbook.llm.tables import stored
from marginbook.llm.words import split_words

_BUCKET_BITS = 20
# Two reserved buckets follow the hashed ones: word bigrams repeated within a text, and positions with no valid n-gram.
_REPEATED_PAIR, _NO_GRAM, _ALL_BUCKETS = range(
    1 << _BUCKET_BITS, (1 << _BUCKET_BITS) + 3
)
_CHARACTER_GRAMS = (3, 5, 7)
_MULTIPLIER = np.uint32(0x9E3779B1)
_FOLDS = 4
_SUMS = ("total", "squares", "products")
_SUM_COLUMNS = [f"{name}_{fold}" for name in _SUMS for fold in range(_FOLDS)]
_ROWS_PER_TASK = 1000
_BUCKETS_PER_BATCH = 1 << 16

Grams = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Classifier:
    """A linear model over selected hash buckets. The weights and bias already include the calibration."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, probability: float) -> "Classifier":
        return cls(
            np.empty(0, np.int64),
            np.empty(0),
            float(np.log(probability / (1 - probability))),
        )


def _hashed_grams(texts: pa.Array) -> Grams:
    """Return, for each n-gram type, the hash bucket at every word or character position and the per-text offsets."""

    def mask_boundary_ngrams(
        buckets: np.ndarray, offsets: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        boundary_positions = (offsets[:, None] - np.arange(1, width)).ravel()
        buckets[boundary_positions[boundary_positions >= 0]] = _NO_GRAM
        return buckets.astype(np.int64), offsets

    words = split_words(pc.utf8_lower(texts))
    bigrams = random_at(words.hashes, np.roll(words.hashes, -1))
    is_repeated = (
        pd.Series(random_at(bigrams, np.repeat(np.arange(len(texts)), words.counts)))
        .duplicated()
        .to_numpy()
    )
    ngrams = [
        mask_boundary_ngrams(words.hashes >> (64 - _BUCKET_BITS), words.offsets, 1),
        mask_boundary_ngrams(
            np.where(is_repeated, _REPEATED_PAIR, bigrams >> (64 - _BUCKET_BITS)),
            words.offsets,
            2,
        ),
    ]

    characters, offsets = code_points(texts)
    hashes = characters * _MULTIPLIER
    for width in range(2, max(_CHARACTER_GRAMS) + 1):
        hashes = (hashes + np.roll(characters, 1 - width)) * _MULTIPLIER
        if width in _CHARACTER_GRAMS:
            ngrams.append(
                mask_boundary_ngrams(hashes >> (32 - _BUCKET_BITS), offsets, width)
            )
    return ngrams


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.maximum(pc.utf8_length(texts).to_numpy(), 1)


def _build_features(texts: pa.Array, ngrams: Grams, buckets: np.ndarray) -> np.ndarray:
    """Build a feature matrix with one row per text and one column per bucket in ``buckets``."""
    width = len(buckets) + 1
    column_map = np.full(_ALL_BUCKETS, width - 1, np.min_scalar_type(width))
    n_cells = len(texts) * width
    column_map[buckets] = np.arange(len(buckets))
    counts = sum(
        np.bincount(
            np.repeat(np.arange(0, n_cells, width), np.diff(offsets))
            + column_map.take(ids),
            minlength=n_cells,
        )
        for ids, offsets in ngrams
    )
    return np.sqrt(counts.reshape(-1, width)[:, :-1] / _lengths(texts)[:, None])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def predict_probabilities(
    texts: pa.Array, classifiers: Sequence[Classifier]
) -> list[np.ndarray]:
    """Return, for each classifier, the probability that each text has label 1."""
    ngrams = _hashed_grams(texts)
    return [
        _sigmoid(
            (_build_features(texts, ngrams, model.buckets) * model.weights).sum(axis=1)
            + model.bias
        )
        for model in classifiers
    ]


def labelled_examples(
    docs: DataFrame, labels: DataFrame, names: Sequence[str], max_rows: int = 4000
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, full ``text`` and ``labels``.

    The ``labels`` struct holds the label columns listed in ``names``. Rows with a null id and labels with no matching
    document are dropped. Duplicate ids are resolved by taking the minimum text and the minimum of each label.
    """
    matched = labels.dropna(how="all", subset=list(names)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    deduped = matched.groupBy("doc_id").agg(
        struct(*(F.min(name).alias(name) for name in names)).alias("labels")
    )
    sampled = deduped.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = examples.groupBy("doc_id", "labels").agg(
        sanitize_text(F.min("text")).alias("text")
    )
    return stored(examples.repartition(1 + max_rows // _ROWS_PER_TASK))


def _sum_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the feature, its square and its product with the label, per bucket and fold within a partition."""
    sums = np.zeros((len(_SUMS), _FOLDS * _ALL_BUCKETS), np.float32)
    for batch in batches:
        for rows in slice_batch(batch["text"]):
            texts, labels, folds = (
                batch["text"][rows],
                batch["label"][rows].to_numpy(),
                batch["fold"][rows].to_numpy(),
            )
            starts = np.arange(len(texts)) * _ALL_BUCKETS
            flat_indices = [
                np.repeat(starts, np.diff(offsets)) + buckets
                for buckets, offsets in _hashed_grams(texts)
            ]
            flat_indices, counts = np.unique(
                np.concatenate(flat_indices), return_counts=True
            )
            row, bucket = np.divmod(flat_indices, _ALL_BUCKETS)
            feature = np.sqrt(counts / _lengths(texts)[row])
            for total, values in zip(
                sums, (feature, feature**2, feature * labels[row])
            ):
                np.add.at(
                    total, folds[row] * _ALL_BUCKETS + bucket, values.astype(np.float32)
                )
    sums = sums.reshape(-1, _ALL_BUCKETS)
    nonempty_buckets = np.flatnonzero(sums[:_FOLDS, :_NO_GRAM].any(axis=0))
    for start in range(0, len(nonempty_buckets), _BUCKETS_PER_BATCH):
        batch_buckets = nonempty_buckets[start : start + _BUCKETS_PER_BATCH]
        yield pa.record_batch(
            [batch_buckets, *sums[:, batch_buckets]], ["bucket", *_SUM_COLUMNS]
        )


def _select_feature_buckets(
    df: DataFrame, counts: Mapping[int, np.ndarray], limit: int
) -> dict[int, np.ndarray]:
    """Select each fold's top buckets by label correlation on its training split, whose class ``counts`` are given."""

    def correlation_score(fold: int) -> Column:
        train_folds = [other for other in range(_FOLDS) if other != fold]
        total, squares, products = (
            F.sum(sum(col(f"{name}_{other}") for other in train_folds))
            for name in _SUMS
        )
        n_rows = int(counts[fold].sum())
        n_positive = int(counts[fold][1])
        covariance = products - total * n_positive / n_rows
        variance = greatest(squares - total * total / n_rows, lit(1e-12))
        return (
            (covariance * covariance / variance).cast("float").alias(f"without_{fold}")
        )

    sums = df.mapInArrow(
        _sum_by_bucket,
        ", ".join(["bucket long", *(f"{name} float" for name in _SUM_COLUMNS)]),
    )
    scores = stored(sums.groupBy("bucket").agg(*map(correlation_score, counts)))
    top = {
        fold: scores.orderBy(desc(f"without_{fold}"), "bucket")
        .select("bucket")
        .take(limit)
        for fold in counts
    }
    return {fold: np.array(rows, np.int64).ravel() for fold, rows in top.items()}


def fit_logistic_regression(
    features: np.ndarray, is_positive: np.ndarray, penalty: float, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with FISTA (Beck and Teboulle, 2009), using an L1 ``penalty`` on standardised weights."""
    means = features.mean(axis=0)
    stds = features.std(axis=0) + 1e-6
    design = np.column_stack(
        [(features - means) / stds, np.ones(len(features))]
    ).astype(np.float32)
    # The Frobenius norm bounds the largest eigenvalue, and therefore the curvature of the loss.
    learning_rate = 4 / float(np.linalg.norm(design.T @ design))
    shrinkage = learning_rate * len(design) * penalty
    coefs = lookahead = np.zeros(design.shape[1], np.float32)
    for step in range(steps):
        new_coefs = lookahead - learning_rate * (
            (_sigmoid(design @ lookahead) - is_positive) @ design
        )
        new_coefs[:-1] -= new_coefs[:-1].clip(-shrinkage, shrinkage)
        coefs, lookahead = new_coefs, new_coefs + (new_coefs - coefs) * (
            step / (step + 3)
        )
    weights = coefs[:-1].astype(float) / stds
    return weights, float(coefs[-1] - weights @ means)


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins (Platt, 1999), using damped Newton steps."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design, coefs = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    for _ in range(30):
        probabilities = _sigmoid(design @ coefs)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])


def _collect_training_data(
    df: DataFrame, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the feature matrix, boolean labels and fold assignments to the driver."""

    def extract_features(texts: pa.Array) -> pa.ListArray:
        features = _build_features(texts, _hashed_grams(texts), buckets).astype(
            np.float32
        )
        return to_list_array(features.ravel(), np.arange(len(texts) + 1) * len(buckets))

    features_df = df.withColumn(
        "features", batch_udf(extract_features, "array<float>")("text")
    ).drop("text")
    sample = features_df.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(len(sample), len(buckets))
    )
    return features, sample["label"].to_numpy() == 1, sample["fold"].to_numpy()


def fit_classifier(
    examples: DataFrame, label: str, max_features: int = 1024, penalty: float = 0.005
) -> Classifier:
    """Fit and calibrate a classifier on the output of ``labelled_examples``, ignoring null labels.

    At most ``max_features`` features per fold are collected for each example. A fold is skipped if its training split
    is missing a class. If all folds are skipped, the classifier predicts the smoothed positive rate, which is 0.5 with
    no examples. Calibration is skipped if the held-out examples are missing a class.
    """
    df = examples.selectExpr(
        "doc_id",
        "text",
        f"int(int(labels.`{label}`) > 0) AS label",
        f"pmod(hash(doc_id), {_FOLDS}) AS fold",
    ).where("label IS NOT NULL")
    counts = np.zeros((_FOLDS, 2), np.int64)
    for fold, value, count in df.groupBy("fold", "label").count().collect():
        counts[fold, value] = count
    train_counts = {
        fold: by_class
        for fold, by_class in enumerate(counts.sum(axis=0) - counts)
        if by_class.all()
    }
    if not train_counts:
        return Classifier.constant((counts[:, 1].sum() + 1) / (counts.sum() + 2))

    buckets_by_fold = _select_feature_buckets(df, train_counts, max_features)
    buckets = np.unique(np.concatenate(list(buckets_by_fold.values())))
    features, labels, folds = _collect_training_data(df, buckets)
    weights = np.zeros(len(buckets))
    bias = 0.0
    margins = np.zeros(len(features))
    for fold, fold_buckets in buckets_by_fold.items():
        cols = np.searchsorted(buckets, fold_buckets)
        held_out = folds == fold
        fold_weights, fold_bias = fit_logistic_regression(
            features[np.ix_(~held_out, cols)], labels[~held_out], penalty
        )
        margins[held_out] = features[np.ix_(held_out, cols)] @ fold_weights + fold_bias
        weights[cols] += fold_weights / len(buckets_by_fold)
        bias += fold_bias / len(buckets_by_fold)

    scored = np.isin(folds, list(buckets_by_fold))
    nonzero = weights != 0
    slope, intercept = (
        fit_platt_scaling(margins[scored], labels[scored])
        if 0 < labels[scored].mean() < 1
        else (1, 0)
    )
    return Classifier(
        buckets[nonzero], slope * weights[nonzero], slope * bias + intercept
    )
