"""Parse the commit feed: one JSON line per newly fetched commit. Lines may be late, duplicated or malformed."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once
from codestrata.functions.json_text import is_string_or_null_sql, parse_object
from codestrata.functions.times import parse_instant
from codestrata.schemas import (
    COMMIT_KEY,
    EXPORT_SCHEMAS,
    FILE_EDIT_FIELDS,
    FILE_METRIC_FIELDS,
    WAREHOUSE_SCHEMAS,
    Schema,
    to_ddl,
)
from codestrata.sources import records

_COMMIT_SCHEMA = EXPORT_SCHEMAS["commit_records"]
_FILE_SCHEMA = FILE_EDIT_FIELDS | FILE_METRIC_FIELDS
_TIMESTAMP_FIELDS = [
    name for name, data_type in _COMMIT_SCHEMA.items() if data_type == "timestamp"
]
_REQUIRED_FIELDS = ("project_name", "commit_hash", "commit_seq", "author_date")


def _build_line_schema(text_type: str) -> str:
    """Build the DDL schema of a feed line, using ``text_type`` for string and timestamp fields."""

    def build_fields_ddl(schema: Schema) -> str:
        return to_ddl(
            {
                name: re.sub("string|timestamp", text_type, data_type)
                for name, data_type in schema.items()
            }
        )

    return f"{build_fields_ddl(_COMMIT_SCHEMA)}, modified_files array<struct<{build_fields_ddl(_FILE_SCHEMA)}>>"


def _string_type_check_sql(struct_col: str, schema: Schema) -> str:
    """Build a SQL predicate checking that every string field of ``struct_col`` is a JSON string, null or absent."""
    checks = [
        is_string_or_null_sql(f"{struct_col}.{name}")
        for name, data_type in schema.items()
        if data_type == "string"
    ] + [
        f"coalesce(forall({struct_col}.{name}, entry -> {is_string_or_null_sql('entry')}), true)"
        for name, data_type in schema.items()
        if data_type == "array<string>"
    ]
    return " AND ".join(checks)


def parse_deliveries(feed_df: DataFrame) -> DataFrame:
    """Parse each feed line into typed columns, setting ``reason`` if it is invalid. Supports streaming DataFrames.

    Spark would accept any JSON value for a string field, so those fields are read as variants and validated first.
    Only invalid rows retain the raw ``line``.
    """
    parsed_df = compute_once(
        feed_df, "json", parse_object("line", _build_line_schema("variant"))
    )
    valid_types_sql = (
        f"{_string_type_check_sql('json', _COMMIT_SCHEMA)} AND "
        f"coalesce(forall(json.modified_files, file -> {_string_type_check_sql('file', _FILE_SCHEMA)}), true)"
    )
    cast_df = compute_once(
        parsed_df,
        "commit",
        F.col("json").try_cast(f"struct<{_build_line_schema('string')}>"),
    )
    typed_df = cast_df.select("*", "commit.*").withColumns(
        {name: parse_instant(name) for name in _TIMESTAMP_FIELDS}
    )
    invalid_date_sql = " OR ".join(
        f"({name} IS NULL AND commit.{name} IS NOT NULL)" for name in _TIMESTAMP_FIELDS
    )
    missing_field_cases = " ".join(
        f"WHEN {name} IS NULL THEN 'missing {name}'" for name in _REQUIRED_FIELDS
    )
    reason_sql = f"""CASE
        WHEN coalesce(trim(line), '') = '' THEN 'empty line'
        WHEN json IS NULL THEN 'not one complete JSON object with the declared types'
        WHEN NOT ({valid_types_sql}) THEN 'a text field holds another type'
        WHEN {invalid_date_sql} THEN 'unreadable date'
        {missing_field_cases} END"""
    return (
        records.with_merge_flag(typed_df)
        .withColumn("reason", F.expr(reason_sql))
        .selectExpr(
            *WAREHOUSE_SCHEMAS["git_commits"],
            "modified_files",
            "feed_id",
            "received_at",
            "reason",
            "IF(reason IS NULL, NULL, line) AS line",
        )
    )


def get_invalid_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_deliveries` that failed validation."""
    return deliveries_df.where("reason IS NOT NULL").select(
        "feed_id", "received_at", "reason", "line"
    )


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return each commit's latest valid delivery in full, with its valid delivery count. Supports streaming DataFrames."""
    valid_df = deliveries_df.where("reason IS NULL").drop("reason", "line")
    value_cols_sql = ", ".join(
        name for name in valid_df.columns if name not in COMMIT_KEY
    )
    return (
        valid_df.groupBy(*COMMIT_KEY)
        .agg(
            F.expr(
                f"max_by(struct({value_cols_sql}), struct(received_at, feed_id)) AS latest"
            ),
            F.expr("count(*) AS n_deliveries"),
        )
        .select(*COMMIT_KEY, "latest.*", "n_deliveries")
    )


def explode_file_changes(commits_df: DataFrame) -> DataFrame:
    """Explode the ``modified_files`` of feed commits into ``git_commits_changes`` rows."""
    exploded_df = commits_df.selectExpr(
        *COMMIT_KEY, "posexplode(modified_files) AS (position, file)"
    )
    return records.to_change_rows(
        exploded_df.selectExpr(*COMMIT_KEY, "position + 1 AS file_no", "file.*")
    )
