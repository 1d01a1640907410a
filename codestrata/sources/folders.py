"""Read raw output from git, the issue tracker and the analysis tools into the export schemas.

Under the raw directory, each export is either JSON Lines or a directory tree of documents::

    {export}.jsonl                                      any export; a file or a directory of files
    tag_logs/{project}/{any name}
    issue_pages/{project}/{any name}
    refactoring_reports/{project}/{any name}
    smell_reports/{project}/{version}/{source root}/{file name}
    source_files/{project}/{version}/{path}

Version directory names replace each ``/`` with ``-``. Pages and reports are timestamped by file modification
time. Source snapshots include all files, even empty or hidden ones; other exports skip dotfiles.
Large refactoring reports are split at commit boundaries into rows that share a report ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata import files
from codestrata.functions import paths
from codestrata.runtime import materialize
from codestrata.schemas import EXPORT_SCHEMAS, PROJECT_KEY, to_ddl
from codestrata.sources import splitting, trees
from codestrata.sources.tag_logs import parse_tag_versions

# Column expressions for each directory export. "steps" holds a file's path segments relative to the export directory.
_DIRECTORY_EXPORT_COLUMNS = {
    "tag_logs": ["content AS log"],
    "issue_pages": [
        "xxhash64(steps) AS page_id",
        "modified AS fetched_at",
        "content AS html",
    ],
    "refactoring_reports": ["unix_micros(modified) AS report_id", "content AS report"],
    "smell_reports": [
        "get(steps, 1) AS version_path",
        "array_join(slice(steps, 3, greatest(size(steps) - 3, 0)), '/') AS source_root",
        "element_at(steps, -1) AS file_name",
        "content",
        "int(NULL) AS part",
    ],
    "source_files": [
        "get(steps, 1) AS version_path",
        "array_join(slice(steps, 3, size(steps)), '/') AS path",
        "content",
    ],
}


def available(spark: SparkSession, raw_dir: str) -> list[str]:
    """List the exports present in ``raw_dir``."""
    child_names = set(files.children(spark, raw_dir))
    return [
        name
        for name in EXPORT_SCHEMAS
        if f"{name}.jsonl" in child_names
        or name in child_names & _DIRECTORY_EXPORT_COLUMNS.keys()
    ]


def read_raw(
    spark: SparkSession,
    raw_dir: str,
    name: str,
    range_bytes: int = splitting.RANGE_BYTES,
) -> DataFrame:
    """Read one export from its raw files. A JSON line that does not match the export schema fails the read."""
    if files.exists(spark, f"{raw_dir}/{name}.jsonl"):
        return spark.read.json(
            f"{raw_dir}/{name}.jsonl",
            schema=to_ddl(EXPORT_SCHEMAS[name]),
            mode="FAILFAST",
        )
    export_dir = files.qualify_path(spark, f"{raw_dir}/{name}")
    root_df = spark.range(1).select(F.lit(export_dir).alias("folder"))
    files_df = trees.list_files(root_df, shared_levels=2).where("contains(path, '/')")
    if name != "source_files":
        files_df = files_df.where(~paths.file_name("path").startswith("."))
    df = (
        _read_reports(files_df, export_dir, range_bytes)
        if name == "refactoring_reports"
        else trees.with_content(files_df)
    )
    df = df.withColumn("steps", F.split("path", "/")).selectExpr(
        "steps[0] AS project_name", *_DIRECTORY_EXPORT_COLUMNS[name]
    )
    if "version_path" in df.columns:
        df = _with_tag_version(df, read_raw(spark, raw_dir, "tag_logs"))
    return df.select(*EXPORT_SCHEMAS[name])


def _read_reports(files_df: DataFrame, export_dir: str, range_bytes: int) -> DataFrame:
    files_df = materialize(files_df)
    is_large = F.col("n_bytes") > range_bytes
    small_reports_df = trees.with_content(files_df.where(~is_large))
    if files_df.where(is_large).isEmpty():
        return small_reports_df
    large_files_df = files_df.where(is_large).selectExpr(
        "path AS file_name", "n_bytes", "true AS is_json"
    )
    chunks_df = splitting.split_files_into_chunks(
        large_files_df, export_dir, range_bytes
    ).withColumnRenamed("file_name", "path")
    return small_reports_df.unionByName(
        chunks_df.join(files_df.where(is_large), "path")
    )


def _with_tag_version(df: DataFrame, tag_logs_df: DataFrame) -> DataFrame:
    """Add ``version`` from the matching tag, falling back to the directory name if there is none."""
    join_keys = [*PROJECT_KEY, "version_path"]
    tag_versions_df = (
        parse_tag_versions(tag_logs_df)
        .groupBy(*join_keys)
        .agg(F.expr("min_by(version, version_seq) AS version"))
    )
    return df.join(tag_versions_df, join_keys, "left").withColumn(
        "version", F.coalesce("version", "version_path")
    )
