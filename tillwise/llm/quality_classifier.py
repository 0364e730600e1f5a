"""Document quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features: its hashed word and word-shape n-grams. Features are scaled by their
log-count ratio between high- and low-quality texts and L2-normalised. A linear model with hinge loss is fitted by
dual coordinate descent (Hsieh et al., 2008), and Platt scaling converts its margins to probabilities (Platt, 1999).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    Words,
    to_list_array,
    to_utf8_bytes,
    hash_spans,
    hash_windows,
    lengths_to_offsets,
    run_starts,
    span_sums,
)
from tillwise.llm.frames import filter_by_computed, with_computed_columns

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 3, 5)

# Minimum document frequency of an n-gram. Features seen in only one training text would cause overfitting.
MIN_TEXTS = 2
CALIBRATION_FOLDS = 3
MAX_EPOCHS = 200
# Coordinate descent stops once every example's projected gradient is within this tolerance.
TOLERANCE = 0.05

# Maps each byte to its shape character. Non-ASCII bytes count as lowercase, and punctuation maps to itself.
_SHAPE_LOOKUP = np.arange(256, dtype=np.uint8)
_SHAPE_LOOKUP[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPE_LOOKUP[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPE_LOOKUP[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ``ratios`` and ``weights``, plus a ``bias``. The margin is the log-odds of high quality."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    cost: float = 1.0,
    max_examples: int = 10_000,
    max_indicators: int = 25_000_000,
) -> QualityModel:
    """Train the classifier in a single task on the full texts of a bounded sample of labelled documents.

    Sampling uses a hash of ``key``, so it is independent of the file layout. The sample is capped at ``max_examples``
    texts and ``max_indicators`` n-grams in total (4 bytes each). ``cost`` is the SVM penalty parameter C.
    Labels other than 0 and 1, keys with conflicting labels and null keys are dropped. Null texts are treated as empty,
    and rows are deduplicated. If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    sample_order = [F.xxhash64("key"), "key"]
    non_null_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    ).dropna()
    mean_labels = (
        non_null_labels.where(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        mean_labels.where(F.col("label").isin(0, 1))
        .orderBy(*sample_order)
        .limit(max_examples)
    )

    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(sampled_labels), "key"
    )
    examples = with_computed_columns(
        texts,
        "text",
        {"found": "array<int>"},
        lambda batch: [to_list_array(*extract_features(batch))],
    )
    sample = (
        examples.select("key", "label", "found")
        .distinct()
        .orderBy(*sample_order, "found")
        .limit(max_examples)
    )

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = []
        targets = []
        remaining_budget = max_indicators
        for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
            if (remaining_budget := remaining_budget - len(row["found"])) >= 0:
                features.append(row["found"].values.to_numpy())
                targets.append(row["label"].as_py() == 1)
        model = fit(features, np.array(targets, bool), cost)
        yield pa.record_batch({name: [value] for name, value in vars(model).items()})

    schema = "ratios array<float>, weights array<float>, bias double"
    if not (model_table := sample.coalesce(1).mapInArrow(fit_sample, schema).toArrow()):
        return fit([], np.empty(0, bool), cost)
    ratios, weights, bias = (column[0] for column in model_table.columns)
    return QualityModel(
        ratios.values.to_numpy(), weights.values.to_numpy(), bias.as_py()
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

    Existing columns with those names are replaced. Each row is scored independently on its full text; null or blank
    texts are scored from the bias alone. No shuffle is required, and the broadcast model has a fixed size.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            _sigmoid(
                margins(QualityModel(**broadcast_model.value), *extract_features(texts))
            )
        ]

    scored = with_computed_columns(documents, text, {"score": "double"}, score_batch)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Return the documents that score at least ``threshold``, leaving their columns unchanged."""
    score_fn = partial(score_quality, model=model, threshold=threshold, text=text)
    return filter_by_computed(documents, score_fn, F.col("predicted") == 1, [text])


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature indices, and the feature count per text.

    The word shape of ``Shoes!!`` is ``Aa!``. A word identical to the previous word gets a special shape.
    """
    words = Words.of(texts)
    text_indices = words.owners
    word_hashes = hash_spans(*to_utf8_bytes(pc.utf8_lower(words.vocabulary)))[
        words.codes
    ]
    shape_hashes = _hash_shapes(words.vocabulary)[words.codes]
    shape_hashes[~run_starts(text_indices << 32 | words.codes)] = 0

    keys = []
    for tokens, orders in ((word_hashes, WORD_ORDERS), (~shape_hashes, SHAPE_ORDERS)):
        for order in orders:
            ngrams, starts = hash_windows(tokens, text_indices, order)
            keys.append(
                text_indices[starts] << FEATURE_BITS
                | (ngrams >> 64 - FEATURE_BITS).view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_starts(keys)]
    return (keys & NUM_FEATURES - 1).astype(np.int32), np.bincount(
        keys >> FEATURE_BITS, minlength=len(texts)
    )


def margins(
    model: QualityModel, features: np.ndarray, feature_counts: np.ndarray
) -> np.ndarray:
    """Compute the decision function for each text from the output of ``extract_features``."""
    scaled = model.ratios[features].astype(np.float64)
    norms = np.sqrt(span_sums(scaled * scaled, feature_counts))
    return (
        span_sums(scaled * model.weights[features], feature_counts)
        / np.where(norms > 0, norms, 1)
        + model.bias
    )


def fit(examples: list[np.ndarray], targets: np.ndarray, cost: float) -> QualityModel:
    """Fit the SVM and calibrate it with Platt scaling on out-of-fold margins."""
    if targets.all() or not targets.any():
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, float(np.log((targets.sum() + 1) / ((~targets).sum() + 1)))
        )

    folds = (
        np.where(targets, np.cumsum(targets), np.cumsum(~targets)) % CALIBRATION_FOLDS
    )
    out_of_fold_margins = np.zeros(len(examples))
    for fold in range(CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        fold_model = fit_svm(
            [examples[i] for i in train_indices], targets[train_indices], cost
        )
        for index in np.flatnonzero(folds == fold):
            out_of_fold_margins[index] = margins(
                fold_model, examples[index], np.array([len(examples[index])])
            )[0]
    slope, intercept = _fit_sigmoid(out_of_fold_margins, targets)
    svm = fit_svm(examples, targets, cost)
    return QualityModel(svm.ratios, slope * svm.weights, slope * svm.bias + intercept)


def fit_svm(
    examples: list[np.ndarray], targets: np.ndarray, cost: float
) -> QualityModel:
    """Minimise ``0.5 * ||w||^2 + cost * sum(hinge losses)`` by dual coordinate descent.

    The bias is the weight of a constant feature of 1. Most examples stay outside the margin, so the solver uses
    shrinking: it iterates over the support vectors until they converge, and only then makes another full pass.
    """
    ratios = _log_count_ratios(examples, targets)
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = np.zeros(len(examples))
    rng, full_pass = np.random.default_rng(0), True
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for index in rng.permutation(
            len(examples) if full_pass else np.flatnonzero(duals)
        ):
            features = examples[index]
            sign = 1 if targets[index] else -1
            vector = ratios.take(features)
            norm = float(np.sqrt(vector @ vector))
            vector /= norm or 1
            gradient = sign * (float(weights.take(features) @ vector) + bias) - 1
            dual = min(max(duals[index] - gradient / (2 if norm else 1), 0), cost)
            if step := sign * float(dual - duals[index]):
                weights[features] += step * vector
                bias, duals[index], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if full_pass and max_gradient < TOLERANCE:
            break
        full_pass = max_gradient < TOLERANCE
    return QualityModel(ratios, weights, bias)


def _log_count_ratios(examples: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for features, target in zip(examples, targets, strict=True):
        counts[int(target), features] += 1
    is_frequent = counts.sum(axis=0) >= MIN_TEXTS
    neg_counts, pos_counts = counts[:, is_frequent] + 1
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[is_frequent] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def _fit_sigmoid(scores: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic regression. A prior centred on (1, 0) regularises small samples."""
    inputs = np.column_stack([scores, np.ones(len(scores))])
    prior = np.array([1.0, 0.0])
    # The sigmoid's derivative is at most 1/4, which bounds the Hessian, so these steps never overshoot.
    inverse_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = prior
    for _ in range(2000):
        params = params - inverse_hessian @ (
            inputs.T @ (_sigmoid(inputs @ params) - targets) + params - prior
        )
    return tuple((params if params[0] > 0 else prior).tolist())


def _hash_shapes(vocabulary: pa.Array) -> np.ndarray:
    word_bytes, lengths = to_utf8_bytes(vocabulary)
    shapes = _SHAPE_LOOKUP[word_bytes]
    is_run_start = run_starts(shapes)
    is_run_start[lengths_to_offsets(lengths)[:-1]] = True
    return hash_spans(shapes[is_run_start], span_sums(is_run_start, lengths))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
