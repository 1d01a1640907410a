"""Parsing of tag logs, which have one ``hash,date,refs`` line per tagged commit, oldest first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, first_row_per_key
from codestrata.functions.paths import path_safe
from codestrata.functions.times import parse_tag_time
from codestrata.schemas import PROJECT_KEY, VERSION_KEY

_TAG_LINE_PATTERN = r"(?s)\A([^,]*),([^,]*),.*?tag: ([^,]+)"


def parse_tag_versions(tag_logs_df: DataFrame) -> DataFrame:
    """Parse each project's versions and number them in log order, which may differ from date order.

    The first tag on a line is its version. Lines without a tag or a valid date are skipped, and duplicate versions
    keep their first line. A project's log is a single value, which bounds the size of its window partition.
    """
    lines_df = tag_logs_df.repartition(*PROJECT_KEY).selectExpr(
        *PROJECT_KEY, r"posexplode(split(replace(log, '\r'), '\n')) AS (line_no, line)"
    )
    commit_hash, date, version = (
        F.regexp_extract("line", _TAG_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    tags_df = (
        compute_once(lines_df, "author_date", parse_tag_time(date))
        .where("author_date IS NOT NULL")
        .withColumns({"commit_hash": commit_hash, "version": version})
    )
    log_order_window = "OVER (PARTITION BY project_name ORDER BY line_no)"
    return (
        first_row_per_key(tags_df, VERSION_KEY, "line_no")
        .selectExpr(
            *VERSION_KEY,
            "commit_hash",
            "author_date",
            f"lag(version) {log_order_window} AS previous_version",
            f"row_number() {log_order_window} AS version_seq",
        )
        .withColumn("version_path", path_safe("version"))
    )
