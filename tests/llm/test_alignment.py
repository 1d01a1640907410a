"""Test cross-tokenizer alignment against a reference that encodes whole texts and enumerates every link. All texts are synthetic."""

import hashlib
import json
import os
import random
from collections import Counter
from itertools import accumulate, groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from codestrata.llm import jobs, pair_runs, token_groups
from codestrata.llm.alignment import (
    SpillConfig,
    align_tokenizers,
    compute_aligned_spans,
    with_token_bytes,
)
from codestrata.llm.token_groups import (
    DEFAULT_TOKENIZER_FILES,
    TextAligner,
    TokenizerPair,
)
from tests.building import make_df, rows
from tests.llm.corpus import documents, make_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and a last one ",
    "lines\n\n  indented\r\n\ttabbed \n",
    "no  break  space 　 wide  line \x1c \x85 end",
    "it's they'll 'quoted' 12345 3.14",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a word-start ▁ mark is lost",
    "naïve 日本語のテキスト 🙂🙂 \0 �",
    "a" * 300,
    "=" * 257 + " " * 70 + "ab" * 90,
]


@pytest.fixture(scope="module")
def tokenizer_pair() -> TokenizerPair:
    return TokenizerPair.read()


def compute_reference_groups(
    tokenizer_pair: TokenizerPair, texts: list
) -> list[list[tuple[list[int], list[int]]]]:
    byte_tokenizer = Tokenizer.from_str(tokenizer_pair.byte_level_json)
    byte_tokenizer.encode_special_tokens = True
    sp = SentencePieceProcessor(model_proto=tokenizer_pair.piece_model)

    def piece_to_bytes(id_: int) -> bytes:
        piece = sp.id_to_piece(id_)
        return (
            bytes.fromhex(piece[3:5])
            if sp.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list:
        b_ids = sp.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return []
        a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_id_by_end = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
        b_id_by_end = dict(
            zip(accumulate(len(piece_to_bytes(id_)) for id_ in b_ids), b_ids)
        )
        groups, a_group, b_group = [], [], []
        for end in sorted(a_id_by_end.keys() | b_id_by_end.keys()):
            a_group += [a_id_by_end[end]] if end in a_id_by_end else []
            b_group += [b_id_by_end[end]] if end in b_id_by_end else []
            if end in a_id_by_end and end in b_id_by_end:
                groups.append((a_group, b_group))
                a_group, b_group = [], []
        return groups

    return [align_text(text) for text in texts]


def brute_force_alignment(
    tokenizer_pair: TokenizerPair, docs: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    groups_per_doc = compute_reference_groups(
        tokenizer_pair, [text for _, text in docs]
    )
    links_per_doc = [
        [link for group in groups for link in product(*group)]
        for groups in groups_per_doc
    ]
    counts = Counter(link for links in links_per_doc for link in set(links))
    max_counts = Counter()
    for (a_id, _), n_documents in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n_documents)
    doc_stats = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(docs, groups_per_doc, links_per_doc)
    ]
    return doc_stats, sorted(
        (*link, n, n == max_counts[link[0]]) for link, n in counts.items()
    )


@pytest.mark.parametrize(
    "spill", [SpillConfig(), SpillConfig(block_bytes=300, radix_bits=2, fan_in=3)]
)
def test_documents_and_pairs_match_brute_force(spark, tokenizer_pair, spill):
    data = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_text(5 + 7 * seed, seed % 9) for seed in range(25)),
                make_text(20_000, 1),
            ]
        )
    )
    data += [data[20], data[20], (None, "no id"), (3, "an id that is used twice")]
    alignment = align_tokenizers(documents(spark, data), tokenizer_pair, spill=spill)
    expected_docs, expected_pairs = brute_force_alignment(tokenizer_pair, data)
    assert Counter(rows(alignment.documents)) == Counter(expected_docs)
    assert rows(alignment.pairs) == expected_pairs


def test_job_returns_group_checksums_for_sample_corpus(spark, tokenizer_pair, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
    expected, _ = brute_force_alignment(
        tokenizer_pair, list(zip(*table.to_pydict().values()))
    )
    checksums = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in expected
    ]
    assert rows(jobs.align_tokens(spark, tiny_dir)) == sorted(checksums)


@pytest.mark.parametrize("values", [[], [(1, None), (2, ""), (3, "▁")]])
def test_corpus_without_tokens_has_zero_counts_and_no_pairs(
    spark, tokenizer_pair, values
):
    alignment = align_tokenizers(documents(spark, values), tokenizer_pair)
    assert rows(alignment.documents) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in values
    ]
    assert rows(alignment.pairs) == []


def test_spans_cover_text_contiguously_and_match_token_byte_offsets(
    spark, tokenizer_pair
):
    texts = [*EDGE_CASE_TEXTS, make_text(20_000, 1)]
    id_to_token = Tokenizer.from_str(tokenizer_pair.byte_level_json).id_to_token
    actual = rows(
        compute_aligned_spans(documents(spark, list(enumerate(texts))), tokenizer_pair)
    )
    spans_by_doc = {
        doc_id: list(doc_spans)
        for doc_id, doc_spans in groupby(actual, lambda row: row[0])
    }
    for doc_id, groups in enumerate(compute_reference_groups(tokenizer_pair, texts)):
        ends = [
            end - 1
            for end in accumulate(
                sum(len(id_to_token(id_)) for id_ in a_ids) for a_ids, _ in groups
            )
        ]
        spans = enumerate(zip([0, *ends], ends, groups))
        assert spans_by_doc.get(doc_id, []) == [
            (doc_id, index, start, stop, *ids) for index, (start, stop, ids) in spans
        ]
        assert not groups or ends[-1] == len(texts[doc_id].encode())


@pytest.mark.parametrize(
    "values, n_spans", [([], 0), ([(1, None), (2, "")], 0), ([(None, "it is")] * 2, 4)]
)
def test_span_count_for_empty_input_and_duplicate_rows(
    spark, tokenizer_pair, values, n_spans
):
    assert (
        len(rows(compute_aligned_spans(documents(spark, values), tokenizer_pair)))
        == n_spans
    )


def test_with_token_bytes_decodes_id_pairs(spark, tokenizer_pair):
    id_pairs = [
        (a_id, b_id)
        for [a_id], [b_id] in compute_reference_groups(tokenizer_pair, ["the\n"])[0]
    ]
    decoded_df = with_token_bytes(
        make_df(spark, "a_id int, b_id int", id_pairs), tokenizer_pair
    )
    assert rows(decoded_df, "a_token", "b_token") == [
        (b"\n", b"\n"),
        (b" the", b" the"),
    ]


@pytest.mark.parametrize("use_regex", [True, False])
def test_word_splitting_and_cache_eviction_do_not_change_alignment(
    monkeypatch, use_regex
):
    monkeypatch.setattr(token_groups, "_CACHE_BYTES", 20_000)
    byte_level_json, piece_model = (
        Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
        for name in DEFAULT_TOKENIZER_FILES
    )
    config = json.loads(byte_level_json)
    config["pre_tokenizer"]["use_regex"] = use_regex
    tokenizer_pair = TokenizerPair(json.dumps(config), piece_model)
    rng = random.Random(0)
    aligner = TextAligner(tokenizer_pair)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        " ",
        " ",
        "\x1f",
        "'s",
        "the",
        "a",
        "é",
        "語",
        "7",
        ".",
        "«",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    batches = [
        aligner.align(pa.array(texts[start : start + 300]))[0]["groups"]
        for start in range(0, len(texts), 300)
    ]
    expected = brute_force_alignment(tokenizer_pair, list(enumerate(texts)))[0]
    assert pa.concat_arrays(batches).to_pylist() == [row[-1] for row in expected]


def test_large_group_is_counted_without_materializing_links(tokenizer_pair):
    stats, links = TextAligner(tokenizer_pair).align(pa.array(["nr" * 50_000]))
    assert stats["n_links"][0].as_py() == sum(links["weight"].to_pylist()) > 2**31
    assert len(links) < 20


def test_heap_merge_sums_counts_and_finds_maxima_across_frames():
    rng = np.random.default_rng(0)
    runs = [
        np.unique(
            rng.integers(0, 40, 9000) << pair_runs.ID_BITS | rng.integers(0, 900, 9000)
        )
        for _ in range(7)
    ]
    chunks = list(
        pair_runs.merge(
            [pair_runs.build_pair_run([(run, np.ones_like(run))]) for run in runs], 3000
        )
    )
    pairs, counts, is_best = map(np.concatenate, zip(*chunks))
    expected = Counter(np.concatenate(runs).tolist())
    assert len(chunks) > 3
    assert list(zip(pairs.tolist(), counts.tolist())) == sorted(expected.items())
    a_ids = pair_runs.sides(pairs)[0]
    assert all(
        (is_best == (counts == counts[a_ids == a_id].max()))[a_ids == a_id].all()
        for a_id in range(40)
    )


def test_spill_config_rejects_invalid_fan_in():
    with pytest.raises(ValueError, match="fan-in"):
        SpillConfig(fan_in=1)
