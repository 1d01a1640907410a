"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import os
import random
import struct
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from codestrata.llm import jobs, max_plus, piece_lattice
from codestrata.llm.piece_lattice import Lattice
from codestrata.llm.pieces import DEFAULT_MODEL, SentencePieceCodec
from tests.building import rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, documents, make_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \r\n\tand\x00more ",
    "<s> <0x41> </s>",
    "a▁mark",
    "梦想😀Ａﬁ " * 20,
    " " * 150,
    "a" * 151,
    "-" * 70 + "=" * 70,
    "internationalization" * 9,
    make_text(60, 1),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def lattice(library):
    return Lattice(library.serialized_model_proto())


def build_synthetic_model(
    scores: dict[str, float], symbols: Sequence[str] = (), is_bpe: bool = False
) -> bytes:
    """Serialize a SentencePiece model with synthetic pieces, field by field, in the protobuf wire format."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        body = (
            bytes([10, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(body)]) + body

    entries = [serialize_piece(piece, score, 1) for piece, score in scores.items()] + [
        serialize_piece(text, 0, 4) for text in symbols
    ]
    model_type = bytes([18, 2, 24, 2 if is_bpe else 1])
    return serialize_piece("<unk>", 0, 2) + b"".join(entries) + model_type


def test_job_matches_sentencepiece_token_ids(spark, small_dir, library):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    expected = [
        (doc["doc_id"], len(ids := library.encode(doc["text"])), ids, True)
        for doc in docs
    ]
    assert rows(jobs.encode_pieces(spark, small_dir)) == expected


@settings(max_examples=300)
@given(st.text() | st.text(" ab.\néthion-"))
def test_best_path_matches_bpe_encoding(library, lattice, text):
    assert lattice.encode(lattice.normalise(pa.array([text]))).to_pylist() == [
        library.encode(text)
    ]


def test_segment_cache_eviction_does_not_change_token_ids(
    library, lattice, monkeypatch
):
    monkeypatch.setattr(piece_lattice, "_REMEMBERED_BYTES", 2000)
    for seed in [1, 2, 1, 3, 2, 1]:
        text = make_text(200, seed)
        assert lattice.encode(lattice.normalise(pa.array([text]))).to_pylist() == [
            library.encode(text)
        ]


@pytest.mark.parametrize("chunk_chars", [1, 37])
def test_encoding_is_independent_of_chunk_boundaries(spark, library, chunk_chars):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[-1]),
    ]
    result = SentencePieceCodec(spark, chunk_chars=chunk_chars).encode(
        documents(spark, docs)
    )
    added_columns = ["token_ids", "round_trip"]
    assert result.columns == [
        "doc_id",
        *(name for name in COLLIDING_COLUMN_NAMES if name not in added_columns),
        *added_columns,
    ]
    expected = [
        (doc_id, library.encode(text or ""), text != "a▁mark") for doc_id, text in docs
    ]
    assert rows(result, "doc_id", "token_ids", "round_trip") == [
        expected[-1],
        *sorted(expected[:-1]),
    ]


def test_encodes_very_large_documents(spark, library):
    texts = [make_text(60_000, 2), "ab" * 60_000]
    result = SentencePieceCodec(spark).encode(documents(spark, list(enumerate(texts))))
    assert rows(result, "doc_id", "token_ids") == list(enumerate(library.encode(texts)))


def test_unigram_model_returns_most_likely_segmentation(spark, tmp_path):
    rng = random.Random(3)
    pieces = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abcdef", repeat=size)
    ] + ["▁", "▁a"]
    scores = {piece: -rng.randrange(64, 640) / 64 for piece in pieces}
    (tmp_path / "made_up.model").write_bytes(build_synthetic_model(scores))
    library = SentencePieceProcessor(model_file=str(tmp_path / "made_up.model"))
    texts = [
        "".join(rng.choices(letters, k=300))
        for letters in ("abcdef", "abc ", "abcdef?", "a??")
    ]

    codec = SentencePieceCodec(spark, str(tmp_path / "made_up.model"), chunk_chars=11)
    actual = rows(
        codec.encode(documents(spark, list(enumerate(texts)))), "doc_id", "token_ids"
    )
    for (_, ids), expected in zip(actual, library.encode(texts), strict=True):
        assert library.decode(ids) == library.decode(expected)
        assert sum(library.get_score(ids)) == sum(library.get_score(expected))


@pytest.mark.parametrize(
    ("chunk_chars", "expected"), [(100, "▁ a aa aa"), (4, "▁ aa aa a")]
)
def test_tie_break_prefers_longest_last_piece_and_piece_crossing_chunk_boundary(
    spark, tmp_path, chunk_chars, expected
):
    (tmp_path / "made_up.model").write_bytes(
        build_synthetic_model({"▁": -1, "a": -1, "aa": -2})
    )
    library = SentencePieceProcessor(model_file=str(tmp_path / "made_up.model"))
    assert library.encode("aaaaa", out_type=str) == ["▁", "a", "aa", "aa"]
    result = SentencePieceCodec(
        spark, str(tmp_path / "made_up.model"), chunk_chars
    ).encode(documents(spark, [(1, "aaaaa")]))
    assert library.id_to_piece(result.first().token_ids) == expected.split()


@pytest.mark.parametrize("is_bpe", [True, False])
def test_user_defined_symbols_that_overlap_pieces_and_each_other(
    spark, tmp_path, is_bpe
):
    rng = random.Random(4)
    symbols = ["<a>", "<a>b", "b<", "abca", "cccc", ">"]
    pieces = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc<>", repeat=size)
    ] + ["▁"]
    scores = {
        piece: -rng.randrange(64, 640) / 64 for piece in pieces if piece not in symbols
    }
    (tmp_path / "made_up.model").write_bytes(
        build_synthetic_model(scores, symbols, is_bpe)
    )
    library = SentencePieceProcessor(model_file=str(tmp_path / "made_up.model"))
    texts = [
        "".join(rng.choices([*"aabbcc< ?", *symbols], k=length)) for length in range(80)
    ]

    codec = SentencePieceCodec(spark, str(tmp_path / "made_up.model"), chunk_chars=7)
    actual = rows(
        codec.encode(documents(spark, list(enumerate(texts)))), "doc_id", "token_ids"
    )
    assert {
        library.id_to_piece(token_id) for _, ids in actual for token_id in ids
    } >= set(symbols)
    for (_, ids), expected in zip(actual, library.encode(texts), strict=True):
        assert library.decode(ids) == library.decode(expected)
        assert ids == expected if is_bpe else sorted(ids) == sorted(expected)


def test_decode_matches_sentencepiece_and_returns_null_for_invalid_ids(spark, library):
    valid = [
        [],
        [1],
        [0],
        [1, *library.encode(" a 😀"), 2],
        [3 + 0xFF, 264],
        *library.encode(EDGE_CASE_TEXTS[1:]),
    ]
    invalid = [None, [None], [264, 32_000], [-1]]
    ids_df = spark.createDataFrame(
        list(enumerate(valid + invalid)), "number int, ids array<int>"
    )
    actual = rows(
        ids_df.select("number", SentencePieceCodec(spark).decode("ids").alias("text"))
    )
    assert [text for _, text in actual] == [
        *(library.decode(ids) or "" for ids in valid),
        *[None] * len(invalid),
    ]


def test_max_plus_scan_finds_maximum_weight_path(spark):
    rng = random.Random(5)
    matrices = [
        {edge: rng.random() for edge in product(range(3), repeat=2) if edge != (1, 2)}
        for _ in range(7)
    ]
    weights = {
        path: sum(
            matrix.get(edge, -100) for matrix, edge in zip(matrices, pairwise(path))
        )
        for path in product(range(3), repeat=8)
    }
    best_path = max(weights, key=weights.get)
    assert max(reduce(max_plus.multiply, matrices).values()) == pytest.approx(
        weights[best_path]
    )
    steps = pa.table(
        {"chain": ["only"] * 7, "step": range(7), "matrix": max_plus.as_cells(matrices)}
    )
    result = max_plus.decode_best_path(spark.createDataFrame(steps), steps_per_block=3)
    assert [row[1:] for row in rows(result, "step", "entry", "exit")] == list(
        pairwise(best_path)
    )


def test_empty_table(spark):
    assert SentencePieceCodec(spark).encode(documents(spark, [])).count() == 0
