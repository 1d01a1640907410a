"""Explicit schemas for the raw exports and warehouse tables. No job relies on schema inference."""

Schema = dict[str, str]

PROJECT_KEY = ["project_name"]
COMMIT_KEY = ["project_name", "commit_hash"]
CHANGE_KEY = ["project_name", "commit_hash", "file_no"]
ISSUE_KEY = ["project_name", "issue_key"]
LINK_KEY = ["project_name", "issue_key", "commit_hash"]
VERSION_KEY = ["project_name", "version"]
FILE_KEY = ["project_name", "version", "path"]
PACKAGE_VERSION_KEY = ["project_name", "package", "version"]


def parse_schema(ddl: str) -> Schema:
    """Parse ``"name type, name type"`` into an ordered mapping of column names to Spark types."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


COMMIT_FIELDS = parse_schema(
    """project_name string, commit_hash string, commit_message string,
    author string, author_date timestamp, author_timezone int,
    committer string, committer_date timestamp, committer_timezone int, in_main_branch boolean"""
)
FILE_EDIT_FIELDS = parse_schema(
    "old_path string, new_path string, change_type string, diff string"
)
FILE_METRIC_FIELDS = parse_schema(
    "n_loc bigint, complexity bigint, token_count bigint, methods array<string>"
)
ISSUE_FIELDS = parse_schema(
    """issue_key string, creation_date timestamp_ntz, resolution_date timestamp_ntz,
    update_date timestamp_ntz, due_date timestamp_ntz, resolution string, type string, priority string,
    fix_versions array<string>, versions array<string>, time_spent bigint, aggregated_time_spent bigint,
    time_estimate bigint, aggregated_time_estimate bigint, progress_percent string, description string,
    summary string, watch_count bigint, votes bigint, creator_name string, assignee string, reporter string"""
)
_CHANGE_KEY_FIELDS = parse_schema(
    "project_name string, commit_hash string, file_no int"
)
_SOURCE_FILE_FIELDS = parse_schema(
    "project_name string, version string, path string, content string"
)

EXPORT_SCHEMAS: dict[str, Schema] = {
    "project_declarations": parse_schema(
        """declaration_id bigint, project_name string, repo_link string, jira_link string, repo_owner string,
        repo_main_branch string, omit_versions array<string>"""
    ),
    "commit_records": COMMIT_FIELDS
    | parse_schema("parents array<string>, commit_seq bigint"),
    "modified_files": _CHANGE_KEY_FIELDS | FILE_EDIT_FIELDS | FILE_METRIC_FIELDS,
    "file_revisions": _CHANGE_KEY_FIELDS
    | parse_schema(
        "old_path string, new_path string, text_before string, text_after string"
    ),
    "commit_feed": parse_schema("feed_id bigint, received_at timestamp, line string"),
    "tag_logs": parse_schema("project_name string, log string"),
    "tracker_issues": parse_schema("project_name string") | ISSUE_FIELDS,
    "issue_pages": parse_schema(
        "page_id bigint, project_name string, fetched_at timestamp, html string"
    ),
    "refactoring_reports": parse_schema(
        "report_id bigint, project_name string, report string"
    ),
    "smell_reports": parse_schema(
        "project_name string, version string, source_root string, file_name string, content string, part int"
    ),
    "file_measures": parse_schema(
        "project_name string, version string, path string, nloc bigint, ccn bigint, token_count bigint"
    ),
    "source_files": _SOURCE_FILE_FIELDS,
    "full_sources": _SOURCE_FILE_FIELDS,
    "staged_extracts": parse_schema("file_name string, content string"),
}

WAREHOUSE_SCHEMAS: dict[str, Schema] = {
    "projects": parse_schema("project_name string, git_link string, jira_link string"),
    "project_versions": parse_schema(
        """project_name string, version string, commit_hash string, author_date timestamp,
        previous_version string, version_seq int, version_path string"""
    ),
    "git_commits": COMMIT_FIELDS
    | parse_schema("merge boolean, parents array<string>, commit_seq bigint"),
    "git_commits_changes": (
        _CHANGE_KEY_FIELDS
        | FILE_EDIT_FIELDS
        | parse_schema("lines_added bigint, lines_removed bigint")
        | FILE_METRIC_FIELDS
    ),
    "git_commit_release": parse_schema(
        "project_name string, commit_hash string, date timestamp, version string"
    ),
    "git_commit_jira": parse_schema(
        "project_name string, issue_key string, commit_hash string"
    ),
    "jira_issues": EXPORT_SCHEMAS["tracker_issues"],
    "refactoring_miner": parse_schema(
        """project_name string, commit_hash string, refactoring_type string, refactoring_detail string,
        refactoring_path string, package string"""
    ),
    "designite_smells": parse_schema(
        "project_name string, version string, package string, smell string, cause string"
    ),
    "static_metrics": parse_schema(
        """project_name string, package string, version string,
        pkg_files bigint, pkg_loc bigint, pkg_tokens bigint, pkg_cc bigint,
        pkg_average_loc double, pkg_average_cc double, pkg_average_tokens double"""
    ),
}
