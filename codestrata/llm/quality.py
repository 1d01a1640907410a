"""Quality scoring with an SVM over binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

The method follows Wang and Manning, "Baselines and Bigrams" (2012), and is trained with the dual coordinate descent of
Hsieh et al. (2008). N-grams are built from both tokens and word shapes, so that all-caps text, stray symbols and
repeated words are detected even in vocabulary and languages absent from the training data.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from codestrata.llm.recurrent import sigmoid
from codestrata.llm.tasks import map_texts, share, iter_slices
from codestrata.llm.tokens import (
    to_utf8_buffer,
    distinct_pairs,
    hash_strings,
    hash_ngrams,
    offsets_to_parent_indices,
    split_words_and_punctuation,
)
from codestrata.llm.training import Model, SampleBound, fit_on_sample

THRESHOLD = 0.3
SAMPLE_LIMIT = SampleBound(texts=5_000, text_bytes=16 * 2**20)
N_FEATURES = 2**20

_TOKEN_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (2, 4)
_COUNT_BLOCKS = 64
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
_MIN_TEXTS = 2
_SMOOTHING = 2.0


def fit_quality(
    examples: DataFrame, sample: SampleBound = SAMPLE_LIMIT, cost: float = 1.0
) -> Model:
    """Fit the classifier on ``text`` and ``label`` (1 is good).

    The log-count ratios are computed from all examples. The SVM is trained on a bounded ``sample`` of them, with
    ``cost`` as the weight of its hinge loss. With fewer than two classes, every text gets the same score.
    """
    return fit_on_sample(
        examples,
        sample,
        partial(_train, counts=_count_features_by_class(examples), cost=cost),
    )


def quality_score(
    spark: SparkSession, model: Model, text: Column | str = "text"
) -> Column:
    """Return the probability that a text is good. Texts are scored in full, without truncation.

    Null texts are treated as empty, and their score depends only on the bias. Identical texts get identical scores,
    no other column is read, and empty input produces no rows.
    """
    broadcast_model = share(spark, model)
    return map_texts(
        lambda texts: pa.array(_scores(broadcast_model.value, texts)), text, "double"
    )


def dual_coordinate_descent(
    rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus ``cost`` times the total hinge loss.

    Each row lists the feature indices of one example. Its indicator vector is multiplied by ``scale`` and divided by
    :func:`_safe_l2_norm`.
    """
    weights = np.zeros(len(scale))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    active = all_indices = range(len(rows))
    for _ in range(_MAX_EPOCHS):
        max_violation, next_active = 0.0, []
        for index in rng.permutation(active):
            features, sign = rows[index], signs[index]
            values = scale.take(features)
            values /= _safe_l2_norm(values @ values)
            gradient = sign * (weights.take(features) @ values + bias) - 1
            delta = (
                min(max(duals[index] - gradient / (values @ values + 1), 0), cost)
                - duals[index]
            )
            if delta:
                duals[index] += delta
                weights[features] += delta * sign * values
                bias += delta * sign
                max_violation = max(max_violation, abs(gradient))
            if duals[index] > 0 or gradient < 0.2:
                next_active.append(index)
        if max_violation < _TOLERANCE and len(active) == len(rows):
            break
        # Shrinking heuristic: skip examples far outside the margin until the active set converges.
        active = all_indices if max_violation < _TOLERANCE else next_active
    return weights, bias


def _safe_l2_norm(sum_of_squares: np.ndarray) -> np.ndarray:
    """Return a smoothed L2 norm that makes long and short texts comparable and is never 0."""
    return np.sqrt(sum_of_squares + 1)


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hashed n-gram) pairs."""
    tokens = split_words_and_punctuation(texts)
    word_hashes = hash_strings(pc.utf8_lower(tokens.vocabulary))[tokens.ids]
    is_repeat = np.append(False, word_hashes[1:] == word_hashes[:-1])[
        : len(word_hashes)
    ]
    is_repeat[tokens.bounds[tokens.bounds < len(word_hashes)]] = False
    shapes = (
        2 * _encode_word_shapes(tokens.vocabulary)[tokens.ids] + is_repeat
    ).astype(np.uint64) << np.uint64(8)
    ngrams = [hash_ngrams(word_hashes, tokens.bounds, n) for n in _TOKEN_NGRAMS]
    ngrams += [hash_ngrams(shapes, tokens.bounds, n) for n in _SHAPE_NGRAMS]
    features = np.concatenate([hashes % N_FEATURES for hashes, _ in ngrams]).astype(
        np.int64
    )
    return distinct_pairs(
        np.concatenate([offsets_to_parent_indices(offsets) for _, offsets in ngrams]),
        features,
    )


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each token as lower-case, title-case, upper-case or numeric, falling back to its first byte."""
    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_numeric,
    )
    data, offsets = to_utf8_buffer(vocabulary)
    masks = [
        predicate(vocabulary).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    return np.select(
        masks, range(256, 256 + len(predicates)), data[offsets[:-1]].astype(np.int64)
    )


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Return each feature's document frequency per class, with the class sizes in an extra last column.

    Each partition computes partial counts, which are split into blocks and summed in parallel.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * (N_FEATURES + 1), np.int64)
        for batch in batches:
            for label, class_counts in enumerate(counts.reshape(2, -1)):
                for chunk in iter_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    np.add.at(class_counts, _extract_ngram_features(chunk)[1], 1)
                    class_counts[-1] += len(chunk)
        if counts.any():
            yield to_record_batch(
                dict(enumerate(np.array_split(counts, _COUNT_BLOCKS)))
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        if totals:
            yield to_record_batch(totals)

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": list(blocks),
                "counts": [counts.tobytes() for counts in blocks.values()],
            }
        )

    schema = "block bigint, counts binary"
    blocks = (
        examples.mapInArrow(count_partition, schema)
        .repartition("block")
        .mapInArrow(sum_blocks, schema)
        .collect()
    )
    buffer = b"".join(counts for _, counts in sorted(blocks))
    return (
        np.frombuffer(buffer, np.int64).reshape(2, -1)
        if blocks
        else np.zeros((2, N_FEATURES + 1), np.int64)
    )


def _compute_log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in the good class to that in the bad class.

    Smoothing is proportional to the class totals, so unseen features are not biased towards either class.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    bad_freq, good_freq = counts / totals + _SMOOTHING / totals.sum()
    return np.log(good_freq / bad_freq) * (counts.sum(axis=0) >= _MIN_TEXTS)


def _train(
    texts: pa.Array, labels: np.ndarray, counts: np.ndarray, cost: float
) -> Model:
    """Train the SVM and calibrate its probabilities on out-of-fold margins."""
    rows = []
    for chunk in iter_slices(texts):
        text_indices, features = _extract_ngram_features(chunk)
        rows += np.split(
            features.astype(np.int32),
            np.searchsorted(text_indices, np.arange(len(chunk))),
        )[1:]
    counts, class_sizes = counts[:, :-1], counts[:, -1]

    def fit_excluding(holdout_mask: np.ndarray) -> Model:
        train_counts = counts.copy()
        for index in np.flatnonzero(holdout_mask):
            train_counts[labels[index], rows[index]] -= 1
        ratios = _compute_log_count_ratios(train_counts)
        train_indices = np.flatnonzero(~holdout_mask)
        weights, bias = dual_coordinate_descent(
            [rows[index] for index in train_indices],
            ratios,
            2 * labels[train_indices] - 1,
            cost,
        )
        return {
            "weights": np.float32(weights * ratios),
            "squares": np.float32(ratios**2),
            "bias": np.array(bias),
        }

    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        model = fit_excluding(folds == fold)
        for index in np.flatnonzero(folds == fold):
            margins[index] = _compute_margins(
                model, np.zeros_like(rows[index]), rows[index], 1
            )[0]
    return fit_excluding(folds < 0) | {
        "calibration": _fit_platt_scaling(margins, labels, class_sizes)
    }


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return the Platt scaling slope and intercept, corrected from the sample's class priors to the true ones."""
    sample_sizes = np.bincount(labels, minlength=2)
    true_log_odds, sample_log_odds = (
        np.log((sizes[1] + 1) / (sizes[0] + 1)) for sizes in (class_sizes, sample_sizes)
    )
    if not sample_sizes.all():
        return np.array([0.0, true_log_odds])
    targets = np.where(
        labels == 1,
        (sample_sizes[1] + 1) / (sample_sizes[1] + 2),
        1 / (sample_sizes[0] + 2),
    )
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + 1e-3 * np.eye(
            2
        )
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets) + 1e-3 * coefs)
    return coefs + [0.0, true_log_odds - sample_log_odds]


def _compute_margins(
    model: Model, text: np.ndarray, features: np.ndarray, n_texts: int
) -> np.ndarray:
    dot_products, squared_norms = (
        np.bincount(text, model[name][features], n_texts)
        for name in ("weights", "squares")
    )
    return dot_products / _safe_l2_norm(squared_norms) + model["bias"]


def _scores(model: Model, texts: pa.Array) -> np.ndarray:
    slope, intercept = model["calibration"]
    return sigmoid(
        slope * _compute_margins(model, *_extract_ngram_features(texts), len(texts))
        + intercept
    )
