"""Parse saved issue tracker pages: HTML tables with one issue per row and one field per cell."""

from pyspark.sql import DataFrame

from codestrata.frames import first_row_per_key, union_all
from codestrata.functions.text import parse_digits, split_on_white_space
from codestrata.functions.times import parse_tracker_time
from codestrata.runtime import make_arrow_udf
from codestrata.schemas import ISSUE_KEY, ISSUE_FIELDS, WAREHOUSE_SCHEMAS
from codestrata.sources.html_table import body_rows

# CSS class of the cell for each issue column, in column order.
CELL_CLASSES = tuple("""
    issuekey created resolutiondate updated duedate resolution issuetype priority fixVersions versions
    timespent aggregatetimespent timeestimate aggregatetimeestimate progress description summary
    watches votes creator assignee reporter
    """.split())

_PARSERS = {
    "timestamp_ntz": parse_tracker_time,
    "bigint": parse_digits,
    "array<string>": split_on_white_space,
}


def parse_issue_observations(pages_df: DataFrame) -> DataFrame:
    """Return one typed row per occurrence of an issue on a page. Also supports streaming DataFrames.

    ``row_no`` numbers the rows on a page that have an issue key. Pages without a table yield no rows and
    unparseable values become null, so a malformed page cannot fail the job.
    """
    table_rows = make_arrow_udf(body_rows, cell_classes=CELL_CLASSES)("html")
    cells_df = (
        pages_df.where("html IS NOT NULL")
        .withColumn("rows", table_rows)
        .selectExpr(
            "*",
            "posexplode(filter(rows, cells -> cells[0] IS NOT NULL)) AS (position, cells)",
        )
    )
    raw_issues_df = cells_df.selectExpr(
        "page_id",
        "position + 1 AS row_no",
        "project_name",
        *(f"cells[{index}] AS {name}" for index, name in enumerate(ISSUE_FIELDS)),
        "fetched_at",
    )
    return raw_issues_df.withColumns(
        {
            name: _PARSERS[data_type](name)
            for name, data_type in ISSUE_FIELDS.items()
            if data_type in _PARSERS
        }
    )


def get_latest_states(pages_df: DataFrame, *exported_dfs: DataFrame) -> DataFrame:
    """Return the latest state of each issue across all pages, falling back to its row in ``exported_dfs``."""
    newest_first = "fetched_at DESC NULLS LAST, page_id DESC, row_no DESC"
    states_df = union_all([parse_issue_observations(pages_df), *exported_dfs])
    return first_row_per_key(states_df, ISSUE_KEY, newest_first).selectExpr(
        *WAREHOUSE_SCHEMAS["jira_issues"]
    )
