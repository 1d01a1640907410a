"""Toxicity scoring with a bidirectional gated recurrent network over word and character embeddings.

Each word is represented by a learned word embedding concatenated with a pooled character n-gram embedding, which
generalizes to inflections and misspellings. The network scores overlapping windows of a text and takes the maximum,
so a single toxic passage is enough to flag a long document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from codestrata.llm.recurrent import Adam, forward, init_weights, sigmoid
from codestrata.llm.tasks import map_texts, share, iter_slices
from codestrata.llm.tokens import (
    lengths_to_offsets,
    to_utf8_buffer,
    distinct_pairs,
    hash_strings,
    hash_ngrams,
    offsets_to_parent_indices,
    take_lists,
    split_words,
)
from codestrata.llm.training import Model, SampleBound, fit_on_sample

THRESHOLD = 0.5
SAMPLE_LIMIT = SampleBound(texts=5_000, text_bytes=16 * 2**20)
WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_CHARACTER_NGRAMS = (4, 5)
_EMBEDDING_TABLE_ROWS = 2**18
_EMBEDDING_DIM = 8
_HIDDEN_SIZE = 16
_WINDOWS_PER_PASS = 512

_TEXTS_PER_CLASS_AND_STEP = 12
_MAX_EPOCHS = 12
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 2.0
_INPUT_NOISE = 0.3
_LABEL_NOISE = 0.1


def fit_toxicity(
    examples: DataFrame, sample: SampleBound = SAMPLE_LIMIT, steps: int = 200
) -> Model:
    """Train the network for at most ``steps`` on a bounded ``sample`` of ``text`` and ``label`` (1 is toxic).

    Labels are per document, so each step trains on the highest-scoring window of each text. A minibatch has 12 texts
    per class, and the embeddings are initialized from counts over the whole sample. If either class has no examples,
    as with an empty DataFrame, training is skipped and the model scores every text 0.
    """
    return fit_on_sample(examples, sample, partial(_train, steps=steps))


def toxicity_score(
    spark: SparkSession, model: Model, text: Column | str = "text"
) -> Column:
    """Return the maximum window score, from 0 to 1, over the whole text. Null texts and texts without words score 0."""
    shared_model = share(spark, model)
    return map_texts(
        lambda texts: pa.array(_scores(shared_model.value, texts)), text, "double"
    )


def drop_toxic(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below the threshold, unchanged and including duplicates. Empty input stays empty."""
    return docs.where(toxicity_score(docs.sparkSession, model) < threshold)


@dataclass(frozen=True)
class _EmbeddingBag:
    """The embedding table rows to pool for each distinct word in a batch."""

    rows: np.ndarray
    bounds: np.ndarray

    def pool(self, table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            table.take(self.rows, axis=0), self.bounds[:-1]
        ) * self._scale(self.bounds)

    def adjust(
        self, table: np.ndarray, word_ids: np.ndarray, update: np.ndarray
    ) -> None:
        positions, offsets = take_lists(self.bounds, word_ids)
        np.add.at(
            table,
            self.rows[positions],
            (update * self._scale(offsets))[offsets_to_parent_indices(offsets)],
        )

    @staticmethod
    def _scale(offsets: np.ndarray) -> np.ndarray:
        return np.diff(offsets).astype(np.float32)[:, None] ** -0.5


class _Batch:
    """A batch of tokenized texts with their embedding indices and sliding windows."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(texts)
        vocabulary = pc.utf8_lower(self.words.vocabulary)
        self.bags = {
            "words": _EmbeddingBag(
                _to_embedding_indices(hash_strings(vocabulary)),
                np.arange(len(vocabulary) + 1),
            ),
            "characters": _build_char_ngram_bag(vocabulary),
        }
        lengths = np.diff(self.words.bounds)
        n_extra_windows = -(-np.maximum(lengths - WINDOW_WORDS, 0) // WINDOW_STRIDE)
        self.window_bounds = lengths_to_offsets((lengths > 0) + n_extra_windows)
        text_idx = offsets_to_parent_indices(self.window_bounds)
        self.starts = self.words.bounds[text_idx] + WINDOW_STRIDE * (
            np.arange(len(text_idx)) - self.window_bounds[text_idx]
        )
        self.ends = self.words.bounds[text_idx + 1]

    def vectors(self, model: Model) -> np.ndarray:
        return np.hstack([bag.pool(model[name]) for name, bag in self.bags.items()])

    def windows(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids and padding mask of the selected windows, both shaped (time step, window)."""
        positions = self.starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        return (
            self.words.ids[np.minimum(positions, self.ends[indices] - 1)],
            positions >= self.ends[indices],
        )

    def logits(self, model: Model, embeddings: np.ndarray) -> np.ndarray:
        window_logits = np.empty(len(self.starts), np.float32)
        for start in range(0, len(window_logits), _WINDOWS_PER_PASS):
            window_slice = slice(start, start + _WINDOWS_PER_PASS)
            word_ids, padding = self.windows(window_slice)
            window_logits[window_slice], _ = forward(
                model, _gather_window_inputs(embeddings, word_ids), padding
            )
        return window_logits


def _to_embedding_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes % _EMBEDDING_TABLE_ROWS).astype(np.int64)


def _build_char_ngram_bag(vocabulary: pa.Array) -> _EmbeddingBag:
    """Build an embedding bag from the n-grams of each word's UTF-8 bytes, including start and end markers."""
    data, byte_offsets = to_utf8_buffer(
        pc.binary_join_element_wise("<", vocabulary.cast(pa.string()), ">", "")
    )
    ngrams_by_size = [
        hash_ngrams(data.astype(np.uint64), byte_offsets, n) for n in _CHARACTER_NGRAMS
    ]
    word_order = np.argsort(
        np.concatenate(
            [offsets_to_parent_indices(offsets) for _, offsets in ngrams_by_size]
        ),
        kind="stable",
    )
    hashes = np.concatenate([ngram_hashes for ngram_hashes, _ in ngrams_by_size])
    return _EmbeddingBag(
        _to_embedding_indices(hashes[word_order]),
        sum(offsets for _, offsets in ngrams_by_size),
    )


def _gather_window_inputs(embeddings: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(embeddings.take(word_ids, axis=0).transpose(0, 2, 1))


def _scores(model: Model, texts: pa.Array) -> np.ndarray:
    max_logits = np.full(len(texts), -np.inf)
    if model:
        batch = _Batch(texts)
        np.maximum.at(
            max_logits,
            offsets_to_parent_indices(batch.window_bounds),
            batch.logits(model, batch.vectors(model)),
        )
    return 1 / (1 + np.exp(-max_logits))


def _train(texts: pa.Array, labels: np.ndarray, steps: int) -> Model:
    """Minimize cross-entropy on each text's highest-scoring window, with Adam for the network and SGD for embeddings."""
    has_words = np.concatenate(
        [np.diff(split_words(chunk).bounds) > 0 for chunk in iter_slices(texts)]
    )
    class_indices = [np.flatnonzero(has_words & (labels == label)) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return {}
    rng = np.random.default_rng(0)
    network = init_weights(2 * _EMBEDDING_DIM, _HIDDEN_SIZE, rng)
    model = network | _init_embedding_tables(texts, labels)
    optimizer = Adam(network)
    n_per_class = _TEXTS_PER_CLASS_AND_STEP
    steps = min(steps, 60 + _MAX_EPOCHS * min(map(len, class_indices)) // n_per_class)
    minibatches = np.hstack(
        [
            np.resize(rng.permutation(indices), (steps, n_per_class))
            for indices in class_indices
        ]
    )
    for step, batch_indices in enumerate(minibatches):
        batch = _Batch(texts.take(batch_indices))
        embeddings = batch.vectors(model)
        by_text_and_logit = np.lexsort(
            (
                batch.logits(model, embeddings),
                offsets_to_parent_indices(batch.window_bounds),
            )
        )
        word_ids, padding = batch.windows(
            by_text_and_logit[batch.window_bounds[1:] - 1]
        )
        inputs = _gather_window_inputs(embeddings, word_ids)
        inputs += _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
        logits, backward = forward(model, inputs, padding)
        gradients, d_inputs = backward(_loss_gradient(logits, labels[batch_indices]))
        lr_decay = min(1.0, 2 * (1 - step / steps))
        optimizer.step(gradients, _NETWORK_LEARNING_RATE * lr_decay)
        updates = np.hsplit(
            -_EMBEDDING_LEARNING_RATE
            * lr_decay
            * d_inputs.transpose(0, 2, 1)[~padding],
            len(batch.bags),
        )
        for (name, bag), update in zip(batch.bags.items(), updates):
            bag.adjust(model[name], word_ids[~padding], update)
    return model


def _loss_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the mean cross-entropy gradient, assuming any text may be labelled toxic with probability ``_LABEL_NOISE``.

    The gradient vanishes for a toxic label that no window supports, so the network does not learn to flag harmless words.
    """
    scores = sigmoid(logits)
    signal_prob = (1 - _LABEL_NOISE) * scores
    return np.where(
        labels == 1, (scores - 1) * signal_prob / (signal_prob + _LABEL_NOISE), scores
    ) / len(labels)


def _init_embedding_tables(texts: pa.Array, labels: np.ndarray) -> Model:
    """Initialize the embeddings to zero, except for the first dimension, which holds each row's toxic log ratio.

    A document-level label covers hundreds of words. With all-zero initialization, the network would need many more
    examples to identify the few that matter.
    """
    doc_freqs = {
        name: np.zeros((2, _EMBEDDING_TABLE_ROWS)) for name in ("words", "characters")
    }
    chunk_start = 0
    for chunk in iter_slices(texts):
        batch = _Batch(chunk)
        text_idx, word_ids = distinct_pairs(
            offsets_to_parent_indices(batch.words.bounds), batch.words.ids
        )
        for name, bag in batch.bags.items():
            positions, offsets = take_lists(bag.bounds, word_ids)
            row_text_idx, rows = distinct_pairs(
                text_idx[offsets_to_parent_indices(offsets)], bag.rows[positions]
            )
            np.add.at(
                doc_freqs[name].reshape(-1),
                labels[chunk_start + row_text_idx] * _EMBEDDING_TABLE_ROWS + rows,
                1.0,
            )
        chunk_start += len(chunk)
    tables = {
        name: np.zeros((_EMBEDDING_TABLE_ROWS, _EMBEDDING_DIM), np.float32)
        for name in doc_freqs
    }
    for name, (clean_counts, toxic_counts) in doc_freqs.items():
        tables[name][:, 0] = _toxic_log_ratio(clean_counts, toxic_counts)
    return tables


def _toxic_log_ratio(clean_counts: np.ndarray, toxic_counts: np.ndarray) -> np.ndarray:
    """Return each row's log ratio of toxic to clean frequency, discounted for small counts and clipped at zero."""
    toxic_lower_bound = (
        np.maximum(np.sqrt(toxic_counts) - 1, 0) ** 2 / toxic_counts.sum()
    )
    clean_upper_bound = (np.sqrt(clean_counts + 1) + 1) ** 2 / clean_counts.sum()
    return np.log(np.maximum(toxic_lower_bound / clean_upper_bound, 1))
