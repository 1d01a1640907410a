"""Helpers for building test inputs and collecting results. All projects, people and code in the tests are fictional."""

import io
import json
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from codestrata import files
from codestrata.schemas import EXPORT_SCHEMAS, Schema, to_ddl, parse_schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: Schema | str, data) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are set to null."""
    columns = parse_schema(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in data
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark: SparkSession, schema: Schema | str, data) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, data),
        schema if isinstance(schema, str) else to_ddl(schema),
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first. Time-zone-aware timestamps are returned in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values, data_type: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` for each value, preserving input order."""
    input_df = make_df(spark, f"i int, x {data_type}", list(enumerate(values)))
    return [
        result for _, result in rows(input_df.select("i", expression.alias("result")))
    ]


def write_exports(folder: Path, **exports) -> str:
    """Append one Parquet file to each named export under ``folder``, from rows or an Arrow table."""
    for name, data in exports.items():
        export_dir = folder / f"{name}.parquet"
        export_dir.mkdir(parents=True, exist_ok=True)
        table = (
            data
            if isinstance(data, pa.Table)
            else make_arrow_table(EXPORT_SCHEMAS[name], data)
        )
        # Write to a temporary file and rename it so that a running stream never reads a partial file.
        pq.write_table(table, export_dir / "_landing")
        (export_dir / "_landing").rename(export_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def day(offset: float) -> datetime:
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def commit(
    commit_hash: str,
    seq: int,
    message: str | None = None,
    project: str = "ab",
    **fields,
) -> dict:
    """Build a ``commit_records`` row. By default, its dates use the sequence number as a day offset."""
    return {
        "project_name": project,
        "commit_hash": commit_hash,
        "commit_seq": seq,
        "commit_message": message,
        "author_date": day(seq % 10_000),
        "author_timezone": 0,
        "committer_date": day(seq % 10_000),
        "committer_timezone": 0,
        "in_main_branch": True,
        "parents": [],
    } | fields


def make_change(
    commit_hash: str, file_no: int, old_path, new_path, project: str = "ab", **fields
) -> dict:
    """Build a ``modified_files`` row."""
    key = {"project_name": project, "commit_hash": commit_hash, "file_no": file_no}
    return (
        key
        | {
            "old_path": old_path,
            "new_path": new_path,
            "change_type": "ModificationType.MODIFY",
        }
        | fields
    )


def make_revision(
    commit_hash: str,
    file_no: int,
    old_path,
    new_path,
    before,
    after,
    project: str = "ab",
) -> dict:
    """Build a ``file_revisions`` row."""
    return dict(
        zip(
            EXPORT_SCHEMAS["file_revisions"],
            (project, commit_hash, file_no, old_path, new_path, before, after),
        )
    )


def issue(
    key: str, time_spent: int | None = None, project: str = "ab", **fields
) -> dict:
    return {
        "project_name": project,
        "issue_key": key,
        "time_spent": time_spent,
    } | fields


def make_feed_line(
    commit_hash: str, seq: int, message: str | None = None, **fields
) -> str:
    return json.dumps(
        commit(commit_hash, seq, message) | fields, default=datetime.isoformat
    )


def make_tag_log(*tags: tuple[str, str, float]) -> str:
    """Build a Git tag log from ``(version, commit hash, day offset)`` entries."""
    return "".join(
        f"{sha},{day(offset):%Y-%m-%d %H:%M:%S %z},tag: {version}\n"
        for version, sha, offset in tags
    )


def page(*issues: dict[str, str]) -> str:
    """Build an issue tracker page with one table row per issue, each given as a mapping of CSS class to cell HTML."""
    html_rows = (
        "".join(
            f'<td class="{css_class}">{text}</td>' for css_class, text in fields.items()
        )
        for fields in issues
    )
    return f"<table><tbody>{''.join(f'<tr>{row}</tr>' for row in html_rows)}</tbody></table>"


@contextmanager
def stopping_before(fragment: str, after: int = 0):
    """Inject and expect a failure just before a write is marked complete under a path containing ``fragment``."""
    create_marker = files.create_marker
    matched_paths = []

    def create_marker_or_fail(spark, path):
        if fragment in path:
            matched_paths.append(path)
            if len(matched_paths) > after:
                raise RuntimeError("stopped for the test")
        create_marker(spark, path)

    with mock.patch.object(
        files, "create_marker", create_marker_or_fail
    ), pytest.raises(Exception, match="stopped for"):
        yield


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written in the block. The yielded list is populated on exit."""
    plans = []
    with mock.patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as mock_init:
        yield plans
    for call in mock_init.call_args_list:
        with redirect_stdout(io.StringIO()) as stdout:
            call.args[1].explain("formatted")
        plans.append(stdout.getvalue())


def n_scans(plans: list[str], fragment: str) -> int:
    """Count the file scans in the plans whose path contains ``fragment``."""
    return sum(
        line.startswith("Location:") and fragment in line
        for plan in plans
        for line in plan.splitlines()
    )
