"""Parse and serialize code smell reports: three CSV files per version and source root, one finding per record.

A large report may span several rows, each with its own header and ``part``. Exports may omit ``part``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, split_large_groups
from codestrata.functions.csv_text import (
    join_fields,
    split_raw_fields,
    split_fields,
    split_records,
    unquote,
)
from codestrata.functions.paths import package_folder
from codestrata.runtime import repartition_if_small
from codestrata.schemas import VERSION_KEY
from codestrata.sources.exports import Exports

# Smell levels that have a report file, and the CSV columns excluded from the smell table.
LEVELS = ("Architecture", "Design", "Implementation")
REPORT_FILES = tuple(f"{level}Smells.csv" for level in LEVELS)
UNUSED_HEADINGS = ("Project Name", "Type Name", "Method Name")

REPORT_KEY = [*VERSION_KEY, "source_root", "file_name", "part"]
_FINDINGS_PER_PART = 10_000


def read(exports: Exports) -> DataFrame:
    """Read, deduplicate and parse the exported smell reports."""
    deduplicated_df = (
        exports["smell_reports"]
        .where(f"file_name IN {REPORT_FILES}")
        .dropDuplicates(REPORT_KEY)
    )
    return parse(
        repartition_if_small(deduplicated_df, exports.size_in_bytes("smell_reports"))
    )


def parse(reports_df: DataFrame) -> DataFrame:
    """Parse reports into one row per CSV record. ``complete`` is false for records with too few fields.

    Column layouts vary by file, so positions are resolved from the header: the first three columns not in
    ``UNUSED_HEADINGS`` are the dotted package name, the smell and its cause.
    """
    used_indices_sql = f"array_compact(transform(header, (name, at) -> IF(name IN {UNUSED_HEADINGS}, NULL, at)))"
    records_df = (
        compute_once(reports_df, "records", split_records("content"))
        .withColumn("header", split_fields(F.get("records", 0)))
        .withColumn("in_use", F.expr(used_indices_sql))
        .withColumn("record", F.expr("explode(slice(records, 2, array_size(records)))"))
    )
    field_columns = {
        name: unquote(F.expr(f"get(fields, get(in_use, {index}))"))
        for index, name in enumerate(["dotted", "smell", "cause"])
    }
    complete_expr = "(size(fields) > get(in_use, 2)) IS TRUE AS complete"
    parsed_df = compute_once(
        records_df, "fields", split_raw_fields("record")
    ).withColumns(field_columns)
    return parsed_df.selectExpr(
        *REPORT_KEY,
        *field_columns,
        complete_expr,
        "IF(complete, NULL, record) AS record",
    )


def findings(parsed_df: DataFrame) -> DataFrame:
    """Build the smell table rows. Identical records are not deduplicated, since each is a separate finding."""
    return (
        parsed_df.where("complete")
        .withColumn("package", package_folder("source_root", "dotted"))
        .selectExpr(
            *VERSION_KEY,
            "package",
            "nullif(smell, '') AS smell",
            "nullif(cause, '') AS cause",
        )
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return incomplete records with the key of their source report."""
    return parsed_df.where("NOT complete").select(*REPORT_KEY, "record")


def as_reports(findings_df: DataFrame) -> DataFrame:
    """Serialize findings as CSV reports, the inverse of :func:`parse`. The input should be materialized.

    Each finding has ``source_root``, ``level``, ``java_package``, ``type_name``, ``method_name``, ``smell`` and
    ``cause``. A row with a null smell is a placeholder that ensures its report is created even with no findings.
    """
    location_headers = {
        "project_name": "Project Name",
        "java_package": "Package Name",
        "type_name": "Type Name",
        "method_name": "Method Name",
    }
    header, record = F.lit(None), F.lit(None)
    for n_location_cols, level in enumerate(LEVELS, start=2):
        layout = dict(list(location_headers.items())[:n_location_cols]) | {
            "smell": f"{level} Smell",
            "cause": "Cause of the Smell",
        }
        header = F.when(F.col("level") == level, ",".join(layout.values())).otherwise(
            header
        )
        record = F.when(F.col("level") == level, join_fields(list(layout))).otherwise(
            record
        )
    group_keys = [*VERSION_KEY, "source_root", "level"]
    records_df = findings_df.select(
        *group_keys, F.when(F.col("smell").isNotNull(), record).alias("record")
    )
    return (
        split_large_groups(records_df, group_keys, _FINDINGS_PER_PART)
        .groupBy(*group_keys, "part")
        .agg(
            F.concat_ws(
                "\n", header, F.sort_array(F.collect_list("record")), F.lit("")
            ).alias("content")
        )
        .selectExpr(
            *VERSION_KEY,
            "source_root",
            "level || 'Smells.csv' AS file_name",
            "content",
            "part",
        )
    )
