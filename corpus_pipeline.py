"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing, and tokenization.

Each stage takes the Spark session, the previous stage's full output, and the input table directory. All stages but the
last preserve the input columns, regardless of their names; the last replaces ``text``, ``token_ids`` and
``round_trip``. Null and empty texts are non-toxic, count as duplicates of each other, and produce no tokens. Long texts
are never truncated. The second stage deduplicates identical rows, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from codestrata.llm import exact_dedup, mixing, near_dedup, toxicity
from codestrata.llm.pieces import SentencePieceCodec
from codestrata.llm.tables import read_documents, read_training_examples
from codestrata.runtime import run_materialized_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a neural toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(read_training_examples(spark, sf_dir, "toxic"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates (five-word shingle similarity >= 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size."""
    return mixing.mix_sources(
        docs, mixing.compute_repetition_rates(docs), annotate=False
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids and a flag for whether they round-trip to the text."""
    return SentencePieceCodec(spark).encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output stays in shared storage until the next is written."""
    return run_materialized_stages(
        read_documents(spark, sf_dir),
        [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES],
    )
