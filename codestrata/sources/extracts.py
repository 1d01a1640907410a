"""Extract files: one project's rows for one table, named ``{project}_{KIND}_{stamp}.{extension}``.

Extracts decouple slow mining from loading and are also the storage format for archived projects. This module
handles file naming and serialization; :mod:`codestrata.sources.staging` manages the staging directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, first_row_per_key, lookup_join
from codestrata.functions import times
from codestrata.functions.csv_text import join_fields, split_fields, split_records
from codestrata.functions.text import format_list, parse_list
from codestrata.schemas import WAREHOUSE_SCHEMAS, Schema
from codestrata.sources import refactoring_reports
from codestrata.sources.warehouse import LOADED_FOR_COLUMN

STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
EXTRACT_KEY = ["project_name", "kind"]


@dataclass(frozen=True)
class ExtractKind:
    """An extract type, with its target table and the table columns omitted from its records."""

    name: str
    table: str
    omitted: tuple[str, ...] = ()
    extension: str = "csv"

    @property
    def fields(self) -> Schema:
        """The record schema, in field order."""
        return {
            name: data_type
            for name, data_type in WAREHOUSE_SCHEMAS[self.table].items()
            if name not in self.omitted
        }


EXTRACT_KINDS = (
    ExtractKind("GIT_COMMITS", "git_commits"),
    ExtractKind("GIT_COMMIT_CHANGES", "git_commits_changes", omitted=("file_no",)),
    ExtractKind("GIT_COMMIT_VERSION", "git_commit_release"),
    ExtractKind("GIT_COMMIT_JIRA", "git_commit_jira", omitted=("project_name",)),
    ExtractKind("JIRA_ISSUES", "jira_issues", omitted=("project_name",)),
    ExtractKind("DESIGNITE_SMELLS", "designite_smells"),
    ExtractKind("STATIC_METRICS", "static_metrics"),
    ExtractKind("REFACTORING_MINER", "refactoring_miner", extension="json"),
)
KIND_BY_TABLE = {kind.table: kind for kind in EXTRACT_KINDS}

# Commit dates are written in local time; these columns hold their UTC offsets.
_TIMEZONE_COLUMNS = {
    "author_date": "author_timezone",
    "committer_date": "committer_timezone",
}


def file_name(project_col: str, kind: ExtractKind, timestamp: str) -> Column:
    """Build the extract file name for the project in ``project_col``."""
    return F.concat(project_col, F.lit(f"_{kind.name}_{timestamp}.{kind.extension}"))


def identify_extracts(files_df: DataFrame) -> DataFrame:
    """Filter to files matching the extract naming pattern and add ``project_name``, ``kind`` and ``staged_at``."""
    kind_pattern = "|".join(
        rf"{kind.name}(?=_.{{19}}\.{kind.extension}\z)" for kind in EXTRACT_KINDS
    )
    project, kind, timestamp = (
        F.regexp_extract("file_name", rf"(?s)\A(.+)_({kind_pattern})_(.{{19}})", group)
        for group in (1, 2, 3)
    )
    parsed_columns = {
        "project_name": project,
        "kind": kind,
        "staged_at": times.parse_extract_stamp(timestamp),
    }
    return files_df.withColumns(parsed_columns).where("staged_at IS NOT NULL")


def get_latest_extracts(extracts_df: DataFrame) -> DataFrame:
    """Return the latest extract for each project and kind."""
    return first_row_per_key(extracts_df, EXTRACT_KEY, "staged_at DESC")


def get_superseded_extracts(extracts_df: DataFrame) -> DataFrame:
    """Return superseded extracts, with the latest extract's file name in ``superseded_by``."""
    latest_df = get_latest_extracts(extracts_df).selectExpr(
        *EXTRACT_KEY, "file_name AS superseded_by"
    )
    return lookup_join(extracts_df, latest_df, EXTRACT_KEY).where(
        "file_name <> superseded_by"
    )


def table_name_for_kind(kind_col: str) -> Column:
    """Map the extract kind in ``kind_col`` to its target table name."""
    return F.expr(
        f"CASE {kind_col} {' '.join(f'WHEN {k.name!r} THEN {k.table!r}' for k in EXTRACT_KINDS)} END"
    )


def format_record(kind: ExtractKind) -> Column:
    """Serialize a row of the kind's target table as a record, without a line terminator."""
    if kind.extension == "json":
        return refactoring_reports.format_report()
    return join_fields(
        [_format_field(name, data_type) for name, data_type in kind.fields.items()]
    )


def _format_field(name: str, data_type: str) -> Column:
    if name in _TIMEZONE_COLUMNS:
        return times.format_commit_time(name, F.col(_TIMEZONE_COLUMNS[name]))
    match data_type:
        case "timestamp":
            return times.format_instant(name)
        case "array<string>":
            return format_list(name)
        case "boolean":
            return F.expr(f"initcap(CAST({name} AS string))")
        case _:
            return F.expr(f"CAST({name} AS string)")


def _parse_field(name: str, data_type: str) -> Column:
    if name in _TIMEZONE_COLUMNS:
        return times.parse_commit_time(
            name, F.expr(f"try_cast({_TIMEZONE_COLUMNS[name]} AS int)")
        )
    match data_type:
        case "timestamp":
            return times.parse_instant(name)
        case "timestamp_ntz":
            return times.parse_wall_clock(name)
        case "array<string>":
            return parse_list(name)
        case "boolean":
            return F.expr(
                f"CASE {name} WHEN 'True' THEN true WHEN 'False' THEN false END"
            )
        case _:
            return F.expr(f"try_cast({name} AS {data_type})")


def split(extracts_df: DataFrame) -> DataFrame:
    """Split identified extracts of any kind into one row per record, with an ``accepted`` flag.

    CSV records are parsed into ``fields`` and accepted if the field count matches the schema. NUL characters are
    stripped first and line endings are normalized to LF. A JSON extract is a single record, parsed into ``commits``.
    An extract with no records yields one row with a null ``accepted``, so every extract appears in the result.
    """
    field_count_cases = " ".join(
        f"WHEN '{kind.name}' THEN {len(kind.fields)}" for kind in EXTRACT_KINDS
    )
    accepted_sql = f"nvl2(record, commits IS NOT NULL OR array_size(fields) <=> CASE kind {field_count_cases} END, NULL)"
    normalized_csv_sql = r"IF(is_json, NULL, replace(replace(replace(content, chr(0)), '\r\n', '\n'), '\r', '\n'))"
    record_array = F.when(
        F.col("content") != "",
        F.coalesce(split_records(F.expr(normalized_csv_sql)), F.array("content")),
    )
    records_df = (
        extracts_df.withColumn("is_json", F.expr("endswith(file_name, '.json')"))
        .withColumn("record", F.explode_outer(record_array))
        .withColumn("report", F.expr("IF(is_json, record, NULL)"))
    )
    fields = split_fields(F.expr("IF(is_json, NULL, record)"))
    return compute_once(
        refactoring_reports.parse(records_df), "fields", fields
    ).selectExpr(
        *EXTRACT_KEY,
        "file_name",
        "fields",
        "commits",
        f"{accepted_sql} AS accepted",
        "IF(accepted, NULL, record) AS record",
    )


def count_records(records_df: DataFrame) -> DataFrame:
    """Count all records from :func:`split` per project and kind, including rejected ones. Empty extracts count as 0."""
    return records_df.groupBy(*EXTRACT_KEY).agg(F.count("accepted").alias("n_records"))


def rejected(records_df: DataFrame) -> DataFrame:
    """Return the records from :func:`split` that cannot be loaded, with their source file names."""
    # Only rejected records retain their raw text, so a scan of stored records can skip files that have none.
    return records_df.where("record IS NOT NULL").select(
        *EXTRACT_KEY, "file_name", "record"
    )


def to_table_rows(records_df: DataFrame, kind: ExtractKind) -> DataFrame:
    """Convert the accepted records of one kind to typed rows. Empty and unparseable values become null."""
    accepted_df = records_df.where(f"kind = '{kind.name}' AND accepted")
    loaded_for_expr = f"project_name AS {LOADED_FOR_COLUMN}"
    if kind.extension == "json":
        reports_df = accepted_df.selectExpr("project_name", loaded_for_expr, "commits")
        return refactoring_reports.refactorings(
            refactoring_reports.explode_commit_entries(reports_df)
        )
    schema = WAREHOUSE_SCHEMAS[kind.table]
    omitted_exprs = [
        name if name in EXTRACT_KEY else f"CAST(NULL AS {schema[name]}) AS {name}"
        for name in kind.omitted
    ]
    field_exprs = [
        f"nullif(fields[{index}], '') AS {name}"
        for index, name in enumerate(kind.fields)
    ]
    return accepted_df.selectExpr(
        loaded_for_expr, *omitted_exprs, *field_exprs
    ).withColumns(
        {
            name: _parse_field(name, data_type)
            for name, data_type in kind.fields.items()
            if data_type != "string"
        }
    )
