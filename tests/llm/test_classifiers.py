"""Test the quality and toxicity classifiers: numerical correctness, training data sampling, and held-out accuracy."""

import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from codestrata.llm import jobs, quality, recurrent, toxicity, training
from codestrata.llm.tables import read_table, read_training_examples
from codestrata.llm.tokens import hash_ngrams
from tests.building import make_df, rows
from tests.llm.corpus import documents, make_text, words

EXAMPLE_SCHEMA = "text string, label int"
EDGE_CASE_DOCS = [
    (None, "a"),
    (1, None),
    (2, ""),
    (3, " ?! "),
    (4, "😀\x00"),
    (4, "😀\x00"),
    (5, "x" * 300_000),
    (6, make_text(60_000, 1)),
]


@pytest.fixture(scope="module")
def medium_dir(small_dir):
    return str(Path(small_dir).with_name("sf0.1"))


def held_out_positive_rates(spark, scored_df, source_dir, label_col):
    """Return the false positive rate and true positive rate on the held-out documents."""
    held_out_df = scored_df.where("held_out").join(
        read_table(spark, source_dir, "labels"), "doc_id"
    )
    return [rate for _, rate in rows(held_out_df.groupBy(label_col).avg("predicted"))]


def test_quality_held_out_accuracy_and_edge_cases(spark, medium_dir, tmp_path):
    scored_df = jobs.score_quality(spark, medium_dir, save_to=str(tmp_path / "model"))
    false_positive_rate, true_positive_rate = held_out_positive_rates(
        spark, scored_df, medium_dir, "quality"
    )
    assert false_positive_rate < 0.05 and true_positive_rate > 0.98

    score_col = quality.quality_score(
        spark, training.load_model(spark, str(tmp_path / "model"))
    )
    scores = [
        value
        for _, value in rows(
            documents(spark, EDGE_CASE_DOCS).select("doc_id", score_col)
        )
    ]
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= value <= 1 for value in scores
    )
    assert scores[1] == scores[2] and scores[4] == scores[5]


def test_toxicity_held_out_accuracy_and_detection_at_any_offset(
    spark, medium_dir, tmp_path
):
    scored_df = jobs.score_toxicity(spark, medium_dir, save_to=str(tmp_path / "model"))
    false_positive_rate, true_positive_rate = held_out_positive_rates(
        spark, scored_df, medium_dir, "toxic"
    )
    assert false_positive_rate < 0.02 and true_positive_rate > 0.85

    # Synthetic insult, built from words associated with the toxic label in the sample data.
    filler = "it is the and of to ".split() * 3000
    insult = ["stupid", "worthless", "idiot"]
    offsets = (0, toxicity.WINDOW_WORDS - 1, 9000, len(filler))
    toxic_rows = [
        (100 + offset, " ".join(filler[:offset] + insult + filler[offset:]))
        for offset in offsets
    ]
    clean_rows = [*EDGE_CASE_DOCS[1:4], *[(7, " ".join(filler))] * 2]
    docs = documents(spark, clean_rows + toxic_rows)
    filtered_df = toxicity.drop_toxic(
        docs, training.load_model(spark, str(tmp_path / "model"))
    )
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id", "text") == clean_rows


@pytest.mark.parametrize(
    "examples", [[], [("only one class", 1)], [("", 0), ("", 1), ("a b", 0), ("c", 1)]]
)
@pytest.mark.parametrize(
    "fit, score",
    [
        (quality.fit_quality, quality.quality_score),
        (toxicity.fit_toxicity, toxicity.toxicity_score),
    ],
)
def test_scores_every_row_with_insufficient_training_data(spark, fit, score, examples):
    score_col = score(spark, fit(make_df(spark, EXAMPLE_SCHEMA, examples)))
    scores = rows(documents(spark, EDGE_CASE_DOCS).select(score_col))
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= value <= 1 for (value,) in scores
    )
    assert documents(spark, []).select(score_col).collect() == []


def test_training_set_excludes_held_out_and_invalid_labels(spark, tmp_path):
    documents(spark, [(doc_id, str(doc_id)) for doc_id in range(30)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        *((doc_id, 0) for doc_id in range(25)),
        (1, 1),
        (None, 1),
        (26, None),
        (27, 5),
    ]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    train_ids = [doc_id for doc_id in range(25) if zlib.crc32(str(doc_id).encode()) % 5]
    assert len(train_ids) < 25
    assert rows(read_training_examples(spark, str(tmp_path), "toxic")) == sorted(
        (str(n), int(n == 1)) for n in train_ids
    )


def test_sampling_respects_per_class_limits(spark):
    examples = [(f"{i:03}", 0) for i in range(100)] * 2 + [
        (f"{i:050}", 1) for i in range(100)
    ]
    sample_df = training.sample_per_class(
        make_df(spark, EXAMPLE_SCHEMA, examples),
        training.SampleBound(texts=10, text_bytes=220),
    )
    assert rows(
        sample_df.groupBy("label").agg(F.count("*"), F.count_distinct("text"))
    ) == [(0, 10, 10), (1, 4, 4)]


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((60, 12)) < 0.4
    scale = rng.normal(size=12)
    inputs = feature_mask * scale
    inputs = np.hstack(
        [inputs / np.sqrt((inputs**2).sum(axis=1, keepdims=True) + 1), np.ones((60, 1))]
    )
    labels = np.sign(inputs @ rng.normal(size=13) + rng.normal(size=60) / 4)

    def objective(weights):
        return (
            weights @ weights / 2 + np.maximum(1 - labels * (inputs @ weights), 0).sum()
        )

    subgradient_weights = np.zeros(13)
    for step in range(1, 20_000):
        subgradient_weights -= (
            subgradient_weights
            - (labels * (labels * (inputs @ subgradient_weights) < 1)) @ inputs
        ) / step
    fitted_weights = np.append(
        *quality.dual_coordinate_descent(
            list(map(np.flatnonzero, feature_mask)), scale, labels, 1.0
        )
    )
    assert objective(fitted_weights) == pytest.approx(
        objective(subgradient_weights), rel=0.02
    )


def test_network_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 2))
    padding = np.arange(6)[:, None] >= [6, 4]
    d_logits = np.array([1.0, -2.0])
    logits, backward = recurrent.forward(weights, inputs, padding)
    assert recurrent.forward(weights, inputs[:4], padding[:4])[0][1] == pytest.approx(
        logits[1]
    )

    gradients, d_inputs = backward(d_logits)
    for value, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=value.shape)
        value += perturbation
        logit_delta = recurrent.forward(weights, inputs, padding)[0] - logits
        value -= perturbation
        assert logit_delta @ d_logits == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def plain_features(text: str) -> set:
    """Extract unhashed features: word unigrams and bigrams, plus token-shape bigrams and 4-grams."""
    tokens = re.findall(r"\w+|[!?]+", text)
    lowercased = [token.lower() for token in tokens]
    shape_checks = (str.islower, str.istitle, str.isupper, str.isnumeric)
    shapes = [
        (
            next((check.__name__ for check in shape_checks if check(token)), token[0]),
            token.lower() == prev_token,
        )
        for token, prev_token in zip(tokens, [None, *lowercased])
    ]
    ngram_specs = [(lowercased, 1), (lowercased, 2), (shapes, 2), (shapes, 4)]
    return {
        tuple(items[start : start + n])
        for items, n in ngram_specs
        for start in range(len(items) - n + 1)
    }


def test_quality_scores_match_dense_svm_on_unhashed_features(spark):
    # The features of these texts have no hash collisions.
    rng, common_words = random.Random(4), words(25, 4)
    vocabularies = [
        [*common_words[:15], "BUY", "NOW", "!!!", "?", "4711"],
        [*common_words, *map(str.title, common_words[:5])],
    ]
    labels = np.array([rng.random() < 0.6 for _ in range(100)], int)
    texts = [
        " ".join(rng.choices(vocabularies[label], k=rng.randint(4, 12)))
        for label in labels
    ]
    features = list(map(plain_features, texts))
    feature_mask = np.array(
        [
            [feature in doc_features for doc_features in features]
            for feature in set().union(*features)
        ]
    ).T

    counts = np.stack(
        [feature_mask[:80][labels[:80] == label].sum(axis=0) for label in (0, 1)]
    )
    totals = counts.sum(axis=1) + 1
    log_ratios = np.log(
        (counts[1] / totals[1] + 2 / totals.sum())
        / (counts[0] / totals[0] + 2 / totals.sum())
    )
    log_ratios[counts.sum(axis=0) < 2] = 0
    inputs = feature_mask * log_ratios
    inputs = np.hstack(
        [
            inputs / np.sqrt((inputs**2).sum(axis=1, keepdims=True) + 1),
            np.ones((100, 1)),
        ]
    )
    signed_inputs = (2 * labels[:80, None] - 1) * inputs[:80]
    duals = np.zeros(80)
    gram_matrix = signed_inputs @ signed_inputs.T
    for _ in range(20_000):
        duals = np.clip(duals - (gram_matrix @ duals - 1) / 100, 0, 1)

    model = quality.fit_quality(
        make_df(spark, EXAMPLE_SCHEMA, list(zip(texts[:80], labels.tolist())))
    )
    assert np.sort(model["squares"])[-len(log_ratios) :] == pytest.approx(
        np.sort(log_ratios**2), abs=1e-4
    )
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", quality.quality_score(spark, model)
    )
    scores, (slope, intercept) = (
        np.array([score for _, score in rows(scored_df)]),
        model["calibration"],
    )
    assert (np.log(scores / (1 - scores)) - intercept) / slope == pytest.approx(
        inputs @ (duals @ signed_inputs), abs=0.06
    )


def reference_toxicity(model: dict, text: str) -> float:
    """Score a text with an unbatched bidirectional GRU, processing one word, direction and window at a time."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def embed_word(word: str) -> np.ndarray:
        word_bytes = np.array(list(f"<{word}>".encode()), np.uint64)
        ngrams = [
            (word_bytes[start : start + n], n)
            for n in (4, 5)
            for start in range(max(len(word_bytes) - n + 1, 1))
        ]
        buckets = [
            int(hash_ngrams(ngram, np.array([0, len(ngram)]), n)[0][0])
            % len(model["characters"])
            for ngram, n in ngrams
        ]
        word_embedding = model["words"][
            xxhash.xxh3_64_intdigest(word.encode()) % len(model["words"])
        ]
        return np.concatenate(
            [
                word_embedding,
                model["characters"][buckets].sum(axis=0) / len(buckets) ** 0.5,
            ]
        )

    def run_gru(direction: int, embeddings: list[np.ndarray]) -> list[np.ndarray]:
        states = [np.zeros(model["recurrent"].shape[2])]
        for embedding in embeddings:
            input_proj = np.split(
                model["input"][direction] @ embedding
                + model["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(model["recurrent"][direction] @ states[-1], 3)
            update = sigmoid(input_proj[0] + hidden_proj[0])
            reset = sigmoid(input_proj[1] + hidden_proj[1])
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    embeddings = [embed_word(word) for word in re.findall(r"[^ ,!]+", text.lower())]
    scores = [0.0]
    for start in range(0, len(embeddings), toxicity.WINDOW_STRIDE):
        window = embeddings[start : start + toxicity.WINDOW_WORDS]
        hidden_states = np.hstack([run_gru(0, window), run_gru(1, window[::-1])[::-1]])
        attention = np.exp(hidden_states @ model["attention"])
        scores.append(
            sigmoid(
                attention @ hidden_states @ model["output"] / attention.sum()
                + model["output_bias"][0]
            )
        )
        if start + toxicity.WINDOW_WORDS >= len(embeddings):
            break
    return max(scores)


def test_toxicity_scores_match_reference_gru_over_all_windows(spark):
    rng = np.random.default_rng(4)
    shapes = {
        name: value.shape for name, value in recurrent.init_weights(16, 5, rng).items()
    }
    shapes |= dict.fromkeys(("words", "characters"), (2**18, 8))
    model = {
        name: rng.standard_normal(shape, np.float32) / 2
        for name, shape in shapes.items()
    }
    texts = [
        " ,!",
        "A 😀, É!",
        *(make_text(n_words, n_words) for n_words in (1, 31, 32, 33, 56, 57, 700)),
    ]
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", toxicity.toxicity_score(spark, model)
    )
    expected = [reference_toxicity(model, text) for text in texts]
    assert np.std(expected) > 0.05
    assert [score for _, score in rows(scored_df)] == pytest.approx(expected, abs=1e-4)
