"""Parse and serialize refactoring reports: JSON documents listing the refactorings found in each analysed commit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, split_large_groups
from codestrata.functions.json_text import is_string_or_null_sql, parse_object
from codestrata.functions.paths import folder
from codestrata.schemas import COMMIT_KEY, PROJECT_KEY
from codestrata.sources.exports import Exports

_COMMITS_SCHEMA = """array<struct<
    sha1 string,
    refactorings array<struct<
        type string, description string, leftSideLocations array<struct<filePath string>>>>>>"""
_TYPE_CHECK_SQL = f"""forall(json, entry -> {is_string_or_null_sql("entry.sha1")} AND forall(entry.refactorings, found ->
    {is_string_or_null_sql("found.type")} AND {is_string_or_null_sql("found.description")}
    AND forall(found.leftSideLocations, place -> {is_string_or_null_sql("place.filePath")}))) IS NOT FALSE"""
_FINDING_STRUCT_SQL = """named_struct(
    'type', refactoring_type,
    'description', refactoring_detail,
    'leftSideLocations', array(named_struct('filePath', refactoring_path)))"""
_ROWS_PER_REPORT = 500


def read(exports: Exports) -> DataFrame:
    """Read and parse the exported refactoring reports."""
    return parse(exports.documents("refactoring_reports"))


def parse(reports_df: DataFrame) -> DataFrame:
    """Replace ``report`` with its parsed ``commits`` array, which is null if the report is invalid.

    Spark coerces any JSON value to a string, so string fields are read as variants and type-checked first.
    """
    variant_commits = parse_object(
        "report", f"commits {_COMMITS_SCHEMA.replace('string', 'variant')}"
    )["commits"]
    typed_commits = F.when(
        F.expr(_TYPE_CHECK_SQL), F.col("json").try_cast(_COMMITS_SCHEMA)
    )
    return compute_once(
        compute_once(reports_df, "json", variant_commits), "commits", typed_commits
    ).drop("report", "json")


def explode_commit_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode reports into one row per commit, preserving the other report columns.

    Refactorings are returned as three parallel arrays, so queries that only count types can prune the
    long descriptions before a shuffle.
    """
    passthrough_cols = [name for name in parsed_df.columns if name != "commits"]
    return (
        parsed_df.selectExpr(*passthrough_cols, "inline(commits)")
        .where("sha1 IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "sha1 AS commit_hash",
            "refactorings.type AS types",
            "refactorings.description AS details",
            "transform(refactorings, found -> get(found.leftSideLocations, 0).filePath) AS paths",
        )
    )


def get_latest_entries(parsed_df: DataFrame) -> DataFrame:
    """Return each commit's entries from the latest report that analysed it."""
    recency_rank = F.expr(
        "rank() OVER (PARTITION BY project_name, commit_hash ORDER BY report_id DESC)"
    )
    return (
        explode_commit_entries(parsed_df)
        .withColumn("recency", recency_rank)
        .where("recency = 1")
        .drop("recency", "report_id")
    )


def refactorings(entries_df: DataFrame) -> DataFrame:
    """Explode commit entries into one row per refactoring, attributed to its first left-side (pre-change) file."""
    passthrough_cols = [
        name for name in entries_df.columns if name not in ("types", "details", "paths")
    ]
    return (
        entries_df.selectExpr("*", "posexplode(types) AS (position, refactoring_type)")
        .selectExpr(
            *passthrough_cols,
            "refactoring_type",
            "details[position] AS refactoring_detail",
            "paths[position] AS refactoring_path",
        )
        .withColumn("package", folder("refactoring_path"))
    )


def findings(parsed_df: DataFrame) -> DataFrame:
    """Build the refactoring table rows. Identical refactorings are not deduplicated."""
    return refactorings(get_latest_entries(parsed_df))


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return reports that are null, truncated or otherwise not a single valid object with a ``commits`` array."""
    return parsed_df.where("commits IS NULL").select(*PROJECT_KEY, "report_id")


def compute_coverage(parsed_df: DataFrame) -> DataFrame:
    """Count analysed commits, commits without findings, refactorings and invalid reports per project."""
    commit_findings_df = (
        get_latest_entries(parsed_df)
        .groupBy(*COMMIT_KEY)
        .agg(F.expr("sum(coalesce(array_size(types), 0)) AS found"))
        .select(*PROJECT_KEY, "found")
    )
    report_validity_df = parsed_df.selectExpr(
        *PROJECT_KEY, "commits IS NULL AS invalid"
    )
    return (
        commit_findings_df.unionByName(report_validity_df, allowMissingColumns=True)
        .groupBy(*PROJECT_KEY)
        .agg(
            F.expr("count(found) AS n_commits"),
            F.expr("count_if(found = 0) AS n_empty_commits"),
            F.expr("coalesce(sum(found), 0) AS n_refactorings"),
            F.expr("count_if(invalid) AS n_invalid_reports"),
        )
    )


def format_report() -> Column:
    """Serialize a refactoring table row as a complete single-line JSON report."""
    entry_sql = f"named_struct('sha1', commit_hash, 'refactorings', array({_FINDING_STRUCT_SQL}))"
    return F.expr(f"to_json(named_struct('commits', array({entry_sql})))")


def to_reports(refactorings_df: DataFrame, report_id: int) -> DataFrame:
    """Serialize refactoring table rows as size-bounded reports that share one ``report_id``.

    A row with a null type represents an analysed commit with no findings. The input should be materialized.
    """
    refactorings_sql = f"sort_array(collect_list({_FINDING_STRUCT_SQL}) FILTER (WHERE refactoring_type IS NOT NULL))"
    return (
        split_large_groups(refactorings_df, PROJECT_KEY, _ROWS_PER_REPORT)
        .repartition(*PROJECT_KEY, "part")
        .groupBy(*COMMIT_KEY, "part")
        .agg(F.expr(f"{refactorings_sql} AS refactorings"))
        .groupBy(*PROJECT_KEY, "part")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(commit_hash AS sha1, refactorings))) AS commits"
            )
        )
        .selectExpr(
            f"{report_id:d}L AS report_id",
            *PROJECT_KEY,
            "to_json(struct(commits)) AS report",
        )
    )
