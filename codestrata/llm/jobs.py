"""Jobs that each apply one operator to a directory with a ``documents`` table and, for the classifiers, ``labels``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.llm import (
    alignment,
    exact_dedup,
    fingerprints,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    preferences,
    quality,
    shard_manifest,
    sharding,
    toxicity,
)
from codestrata.llm.minhash import MinHash
from codestrata.llm.pieces import SentencePieceCodec
from codestrata.llm.prefix_trie import build_prefix_trie, with_last_turns
from codestrata.llm.tables import read_documents, read_table, read_training_examples
from codestrata.llm.token_groups import TokenizerPair
from codestrata.llm.training import held_out, load_model, save_model


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and report which copy of each document is kept."""
    return exact_dedup.exact_duplicates(read_documents(spark, source_dir))


def find_near_duplicates(
    spark: SparkSession,
    source_dir: str,
    shingle_words: int = 3,
    threshold: float = 0.85,
) -> DataFrame:
    """Cluster documents into connected components of near duplicates."""
    return near_dedup.near_duplicates(
        read_documents(spark, source_dir), MinHash(shingle_words, threshold)
    )


def remove_repeated_lines(
    spark: SparkSession, source_dir: str, window_lines: int = line_dedup.WINDOW_LINES
) -> DataFrame:
    """Remove from each document the sequences of lines that already occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(
        read_documents(spark, source_dir).select("doc_id", "text"), window_lines
    )


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a locality-sensitive fingerprint of each document's text."""
    return fingerprints.fingerprint_documents(read_documents(spark, source_dir)).select(
        "doc_id", "fingerprint"
    )


def score_quality(
    spark: SparkSession,
    source_dir: str,
    load_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Score each document's quality with a saved model, or one trained on four fifths of the labels."""
    if load_from:
        model = load_model(spark, load_from)
    else:
        model = quality.fit_quality(
            read_training_examples(spark, source_dir, "quality")
        )
    if save_to:
        save_model(spark, model, save_to)
    return _with_predictions(
        read_documents(spark, source_dir),
        quality.quality_score(spark, model),
        quality.THRESHOLD,
    )


def score_toxicity(
    spark: SparkSession,
    source_dir: str,
    load_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Score each document's toxicity with a saved model, or one trained on four fifths of the labels."""
    if load_from:
        model = load_model(spark, load_from)
    else:
        model = toxicity.fit_toxicity(
            read_training_examples(spark, source_dir, "toxic")
        )
    if save_to:
        save_model(spark, model, save_to)
    return _with_predictions(
        read_documents(spark, source_dir),
        toxicity.toxicity_score(spark, model),
        toxicity.THRESHOLD,
    )


def scan_licenses(
    spark: SparkSession, source_dir: str, table: str = "files"
) -> DataFrame:
    """Detect the license of each row in a table with ``repository``, ``path`` and ``text`` columns."""
    return licenses.scan_licenses(read_table(spark, source_dir, table))


def format_preferences(
    spark: SparkSession, source_dir: str, by_turn: bool = False
) -> DataFrame:
    """Convert the ``chosen`` and ``rejected`` tables to prompts and masked completions, one row per pair or turn."""
    formatter = (
        preferences.preference_turns if by_turn else preferences.format_preferences
    )
    return formatter(
        *(read_table(spark, source_dir, table) for table in ("chosen", "rejected"))
    )


def mix_sources(
    spark: SparkSession,
    source_dir: str,
    weights: dict | None = None,
    temperature: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample, downsample and shuffle the documents so that each source gets its target share of characters."""
    docs = read_table(spark, source_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.compute_repetition_rates(docs, weights, temperature), seed
    )


def encode_pieces(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model, and check that the ids decode back to its text."""
    encoded_df = SentencePieceCodec(spark, model_path).encode(
        read_documents(spark, source_dir).select("doc_id", "text")
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def align_tokens(
    spark: SparkSession,
    source_dir: str,
    byte_level_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Compute per-document alignment statistics for two tokenizers, with a checksum of the token groups."""
    checksum = F.expr("IF(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    tokenizer_pair = TokenizerPair.read(byte_level_path, piece_path)
    return alignment.align_tokenizers(
        read_documents(spark, source_dir), tokenizer_pair, checksum
    ).documents


def map_vocabularies(
    spark: SparkSession,
    source_dir: str,
    byte_level_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Count the documents in which each pair of ids from two tokenizers is aligned, and flag the best matches."""
    docs = read_documents(spark, source_dir)
    tokenizer_pair = TokenizerPair.read(byte_level_path, piece_path)
    pairs_df = alignment.align_tokenizers(
        docs, tokenizer_pair, F.lit("").alias("groups")
    ).pairs
    return alignment.with_token_bytes(pairs_df, tokenizer_pair)


def list_token_spans(
    spark: SparkSession,
    source_dir: str,
    byte_level_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """List each document's byte spans between token boundaries shared by two tokenizers, with the ids from both."""
    return alignment.compute_aligned_spans(
        read_documents(spark, source_dir),
        TokenizerPair.read(byte_level_path, piece_path),
    )


def find_shared_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each prefix of turns in the ``conversations`` table, with its last turn and conversation count."""
    turns_df = read_table(spark, source_dir, "conversations")
    return with_last_turns(build_prefix_trie(turns_df).nodes, turns_df)


def shard_documents(
    spark: SparkSession,
    source_dir: str,
    n_shards: int = sharding.N_SHARDS,
    shards_dir: str | None = None,
) -> DataFrame:
    """Assign documents to byte-balanced shards, write them to ``shards_dir`` if given, and return the assignments.

    ``law`` names the quantity balanced across shards. When balancing by bytes, changing the shard count moves rows
    between existing shards, so ``grown_shard`` is always null.
    """
    sharded_df = sharding.shard_documents(
        read_table(spark, source_dir, "documents"), n_shards
    )
    if shards_dir:
        sharding.write_shards(sharded_df, shards_dir)
        shard_manifest.write_manifest(spark, shards_dir, n_shards)
        sharded_df = spark.read.schema(sharded_df.schema).parquet(shards_dir)
    checksum_sql = "crc32(coalesce(text, '')) AS text_crc32"
    strategy_sql = "'bytes' AS law"
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        checksum_sql,
        strategy_sql,
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def verify_shards(spark: SparkSession, shards_dir: str) -> DataFrame:
    """Check whether each shard written by ``shard_documents`` still holds the same texts in the same slots."""
    return shard_manifest.verify_shards(spark, shards_dir)


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
