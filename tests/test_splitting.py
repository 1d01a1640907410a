"""Check split reads of large extracts and reports against the standard library parsers. All records are synthetic."""

import csv
import io
import json
import random
from itertools import pairwise

import pytest

from codestrata.plans import restoring
from codestrata.sources import folders, record_bounds, refactoring_reports, splitting
from codestrata.sources.extracts import KIND_BY_TABLE
from codestrata.sources.staging import StagingArea
from codestrata.sources.warehouse import Warehouse
from tests.building import rows, write_exports
from tests.comparing import assert_same_rows

EXTRACT_TIMESTAMP = "2024-01-01_00-00-00"


def parse_csv_records(data: bytes) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO(data.decode().replace("\0", ""), newline=None)
        )
        if record
    ]


def pieces(data: bytes, size: int, offset: int = 0) -> list[bytes]:
    starts = range(offset, len(data), size)
    boundaries = record_bounds.cuts(
        (start, record_bounds.moves(data[start : start + size], offset > 0))
        for start in starts
    )
    return [data[start:stop] for start, stop in pairwise([0, *boundaries, len(data)])]


def make_smell_extract(n_records: int) -> bytes:
    rng, buffer = random.Random(0), io.StringIO()
    fragments = [
        "é",
        "語",
        "🙂",
        '"',
        '""',
        ",",
        "\r\n",
        "\n",
        "\r",
        "\0",
        "plain ",
        "\\",
    ]
    causes = (
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(n_records)
    )
    csv.writer(buffer).writerows(
        ["ab", str(i), "p", "smell", cause] for i, cause in enumerate(causes)
    )
    return (
        buffer.getvalue()
        + 'too,short\r\n\r\nab,5" disk,p,"a"b,"never closed\r\nab,1,p,s,c'
    ).encode()


def report(n_commits: int) -> dict:
    finding = {
        "type": "Move Class",
        "description": 'é "}], {" \\',
        "leftSideLocations": [{"filePath": "a/B.java\\"}],
    }
    commits = [
        {"sha1": f"c{i}", "refactorings": [finding] * (i % 3)} for i in range(n_commits)
    ]
    return {
        "tool": {"commits": [1, 2], "note": '"commits": ['},
        "commits": commits,
        "skipped": commits,
    }


def test_csv_splits_preserve_records_for_any_range_size():
    rng = random.Random(0)
    for _ in range(3000):
        data = "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\r\n", "\r", "a", "é", "\0"],
                k=rng.randint(0, 30),
            )
        ).encode()
        splits = pieces(data, rng.randint(1, 9))
        assert [
            record for split in splits for record in parse_csv_records(split)
        ] == parse_csv_records(data)
        assert all(len(parse_csv_records(split)) <= 1 for split in pieces(data, 1))


@pytest.mark.parametrize("indent", [None, 1])
def test_reports_are_split_only_at_commit_boundaries(indent):
    data = json.dumps(report(6), indent=indent, ensure_ascii=False).encode()
    for size in range(1, 120):
        first, *middle, last = pieces(
            data, size, record_bounds.find_commit_list_start(data)
        )
        documents = [
            first + b"{}]}",
            *(b'{"commits": [%b{}]}' % split for split in middle),
            b'{"commits": [' + last,
        ]
        assert [
            entry for doc in documents for entry in json.loads(doc)["commits"] if entry
        ] == report(6)["commits"]
        assert size > 20 or len(documents) == 6


@pytest.mark.parametrize(
    "delivery, part_bytes", [("folder", 7), ("folder", 1000), ("table", 301)]
)
def test_split_load_of_large_extracts_matches_whole_file_read(
    spark, tmp_path, warehouse_dir, delivery, part_bytes
):
    report_bytes = json.dumps(report(40), ensure_ascii=False).encode()
    staged_files = {
        f"ab_DESIGNITE_SMELLS_{EXTRACT_TIMESTAMP}.csv": make_smell_extract(300),
        "ab_DESIGNITE_SMELLS_2020-01-01_00-00-00.csv": make_smell_extract(200),
        f"_hidden_GIT_COMMIT_JIRA_{EXTRACT_TIMESTAMP}.csv": b"AB-1,c\r\n" * 200,
        f"small_GIT_COMMIT_JIRA_{EXTRACT_TIMESTAMP}.csv": b"A-1,c",
        f"ab_REFACTORING_MINER_{EXTRACT_TIMESTAMP}.json": report_bytes,
        f"late_REFACTORING_MINER_{EXTRACT_TIMESTAMP}.json": b" " * splitting.HEAD_BYTES
        + report_bytes,
        # These two reports are intentionally malformed.
        f"short_REFACTORING_MINER_{EXTRACT_TIMESTAMP}.json": report_bytes[
            : len(report_bytes) // 3
        ],
        f"comma_REFACTORING_MINER_{EXTRACT_TIMESTAMP}.json": report_bytes.replace(
            b', {"sha1": "c20"', b', , {"sha1": "c20"'
        ),
    }
    for name, data in staged_files.items():
        (tmp_path / name).write_bytes(data)
    source_dir = write_exports(
        tmp_path / "exports",
        staged_extracts=[(n, d.decode()) for n, d in staged_files.items()],
    )
    staging_dir = str(tmp_path) if delivery == "folder" else None

    summary_df = restoring.restore_warehouse(
        spark, source_dir, warehouse_dir, staging_dir, part_bytes
    )
    assert rows(summary_df, "project_name", "n_loaded", "n_rejected") == [
        *(("_hidden", 200, 0), ("ab", 39, 0), ("ab", 301, 1), ("comma", 0, 1)),
        *(("late", 39, 0), ("short", 0, 1), ("small", 1, 0)),
    ]
    expected = sorted(
        tuple(record)
        for record in parse_csv_records(make_smell_extract(300))
        if len(record) == 5
    )
    warehouse = Warehouse(spark, warehouse_dir)
    assert rows(warehouse["designite_smells"].fillna("")) == expected
    split_df, unsplit_df = (
        warehouse["refactoring_miner"].where(f"project_name = '{name}'")
        for name in ("ab", "late")
    )
    assert rows(split_df.drop("project_name")) == rows(unsplit_df.drop("project_name"))


def test_large_file_is_read_in_bounded_splits_across_partitions(spark, tmp_path):
    (tmp_path / f"ab_DESIGNITE_SMELLS_{EXTRACT_TIMESTAMP}.csv").write_bytes(
        make_smell_extract(3000)
    )
    splits_df = StagingArea(spark, str(tmp_path), 1000).read_newest(
        [KIND_BY_TABLE["designite_smells"]]
    )
    sizes, partition_ids = zip(
        *rows(
            splits_df.where("content <> ''").selectExpr(
                "octet_length(content)", "spark_partition_id()"
            )
        )
    )
    assert sum(sizes) == len(make_smell_extract(3000)) and max(sizes) < 1200
    assert len(set(partition_ids)) > 1


def test_sample_extracts_load_identically_with_small_splits(spark, tiny_dir):
    split_df = restoring.restore_commit_changes(spark, tiny_dir, part_bytes=500)
    assert_same_rows(split_df, restoring.restore_commit_changes(spark, tiny_dir))


def test_large_raw_report_is_split_into_rows_sharing_one_report_id(spark, tmp_path):
    (tmp_path / "refactoring_reports/ab").mkdir(parents=True)
    (tmp_path / "refactoring_reports/ab/all").write_text(json.dumps(report(40)))
    unsplit_df, split_df = (
        folders.read_raw(spark, str(tmp_path), "refactoring_reports", size)
        for size in (10**6, 500)
    )
    assert split_df.count() > 5 and set(rows(split_df, "report_id")) == set(
        rows(unsplit_df, "report_id")
    )
    assert_same_rows(
        *(
            refactoring_reports.findings(refactoring_reports.parse(df))
            for df in (split_df, unsplit_df)
        )
    )
