"""Check shard assignments against cumulative sizes of the sorted rows. All texts are synthetic."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from codestrata.llm import jobs
from codestrata.llm.sharding import shard_documents
from tests.building import rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, documents, make_text


def make_corpus(n_documents: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, make_text(rng.randint(1, 60), doc_id)) for doc_id in range(n_documents)
    ]


def assert_shard_boundaries(
    assignments: list[tuple], n_shards: int, tolerance: float
) -> None:
    """Assert that slots are contiguous and each boundary is within tolerance or at the row boundary nearest its target."""
    counts = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    offsets = [0, *accumulate(size for _, _, size, *_ in assignments)]
    for shard in range(1, n_shards):
        target = offsets[-1] * shard // n_shards
        boundary = offsets[sum(counts[earlier] for earlier in range(shard))]
        assert abs(boundary - target) <= max(
            tolerance * offsets[-1] / n_shards,
            min(abs(offset - target) for offset in offsets),
        )


@pytest.mark.parametrize("tolerance", [0, 0.02])
def test_shards_are_balanced_despite_skewed_text(spark, tolerance):
    values = make_corpus(1000) + [
        (doc_id, make_text(30, 0)) for doc_id in range(1000, 1500)
    ]
    values += [(1500, None), (1501, ""), (None, "né sans numéro")]
    sharded_df = shard_documents(documents(spark, values), 24, tolerance=tolerance)
    assignments = rows(sharded_df, "shard", "slot", "size", "doc_id", "text")
    assert Counter(row[3:] for row in assignments) == Counter(values)
    assert all(
        size == len((text or "").encode()) + 8 for _, _, size, _, text in assignments
    )
    assert_shard_boundaries(assignments, 24, tolerance)


def test_assignments_are_independent_of_partitioning_and_part_size(spark):
    docs_df = documents(spark, make_corpus(400))
    small_parts_df = shard_documents(docs_df.repartition(5), 3, part_bytes=2000)
    assert rows(small_parts_df) == rows(shard_documents(docs_df, 3))
    assert small_parts_df.selectExpr("spark_partition_id()").distinct().count() > 20


def test_small_duplicate_groups_stay_in_one_shard(spark):
    values = [
        (3 * doc_id + copy, text)
        for doc_id, text in make_corpus(600)
        for copy in range(3)
    ]
    shards_by_text = defaultdict(set)
    for text, shard in rows(
        shard_documents(documents(spark, values), 8, tolerance=0.05), "text", "shard"
    ):
        shards_by_text[text].add(shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@pytest.mark.parametrize(
    "values", [[], [(1, None)], [*make_corpus(5), (9, "long " * 400_000)]]
)
def test_fewer_rows_than_shards(spark, values):
    assignments = rows(
        shard_documents(documents(spark, values)), "shard", "slot", "size"
    )
    assert len(assignments) == len(values)
    assert_shard_boundaries(assignments, 24, 0.001)


def test_duplicate_rows_stay_adjacent_and_extra_columns_are_preserved(spark):
    sharded_df = shard_documents(
        documents(spark, make_corpus(20) + [(7, "again")] * 50), 4
    )
    assert Counter(sharded_df.columns) == Counter(
        ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    )
    assert set(rows(sharded_df, "key", "part", "place")) == {("key", "part", "place")}
    duplicates = rows(sharded_df.where("text = 'again'"), "shard", "slot")
    assert duplicates == [
        (duplicates[0][0], duplicates[0][1] + index) for index in range(50)
    ]


def test_documents_are_shuffled_once(spark, tiny_dir):
    plan = (
        jobs.shard_documents(spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_shards_are_written_in_slot_order(spark, tiny_dir, tmp_path):
    assignments = rows(
        jobs.shard_documents(spark, tiny_dir, 2, str(tmp_path / "shards")),
        "shard",
        "slot",
        "text_crc32",
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert len(files) > 2
    assert [zlib.crc32(text.encode()) for text in texts] == [
        checksum for *_, checksum in assignments
    ]


def test_manifest_verification_detects_missing_and_corrupted_files(spark, tmp_path):
    documents(spark, [*make_corpus(5), (5, None), (6, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shards_dir = tmp_path / "shards"
    counts = Counter(
        shard
        for (shard,) in rows(
            jobs.shard_documents(spark, str(tmp_path), 9, str(shards_dir)), "shard"
        )
    )
    verified = rows(
        jobs.verify_shards(spark, str(shards_dir)), "shard", "n_rows", "intact"
    )
    assert verified == [(shard, counts[shard], True) for shard in range(9)]

    # Make a corrupted copy: omit one file and reverse the texts in another, which preserves their lengths.
    tables = {
        file: pq.ParquetFile(file).read() for file in shards_dir.rglob("*.parquet")
    }
    missing_file, *_, corrupted_file = sorted(
        file for file, table in tables.items() if any(table.to_pydict().get("text", ()))
    )
    tables[corrupted_file] = tables[corrupted_file].set_column(
        1, "text", pc.utf8_reverse(tables[corrupted_file]["text"])
    )
    for file in tables.keys() - {missing_file}:
        copy_path = tmp_path / "copy" / file.relative_to(shards_dir)
        copy_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(tables[file], copy_path)
    failed_shards = rows(
        jobs.verify_shards(spark, str(tmp_path / "copy")).where("NOT intact"), "shard"
    )
    assert {f"shard={shard}" for (shard,) in failed_shards} == {
        missing_file.parent.name,
        corrupted_file.parent.name,
    }
    with pytest.raises(FileNotFoundError, match="manifest"):
        jobs.verify_shards(spark, str(tmp_path / "documents.parquet"))


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="shards"):
        shard_documents(documents(spark, []), 0)
