"""The staging area, which holds extracts until they are loaded.

An extract is either a single top-level file delivered by an external tool, or a directory of part files written
by Spark. In both layouts, a large project is read in parallel::

    ab_JIRA_ISSUES_2022-03-07_16-27-25.csv
    kind=GIT_COMMITS/run=1/file_name=ab_GIT_COMMITS_2024-06-01_12-00-00.csv/part-...

Writes are append-only: each creates a new run that becomes visible only once it is complete.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata import files
from codestrata.frames import (
    ProjectFilter,
    empty,
    filter_by_projects,
    lookup_join,
    union_all,
)
from codestrata.functions.times import parse_extract_stamp
from codestrata.runtime import (
    materialize,
    materialize_with_metrics,
    session_defaults,
    repartition_if_small,
    get_partition_count,
)
from codestrata.schemas import to_ddl, parse_schema
from codestrata.sources import extracts, splitting, trees
from codestrata.sources.extracts import STAMP_FORMAT, ExtractKind

BYTES_PER_PART = 8 * 2**20
_RECORDS_PER_PART = 20_000
_COMPLETION_MARKER = "_complete"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PARTS_SCHEMA = parse_schema(
    "file_name string, run int, part string, content string, n_bytes bigint"
)


def resolve_stamp(stamp: str | None) -> str:
    """Validate and return a timestamp such as ``2024-06-01_12-00-00``, defaulting to the current UTC time."""
    timestamp = (
        datetime.strptime(stamp, STAMP_FORMAT)
        if stamp is not None
        else datetime.now(UTC)
    )
    return timestamp.strftime(STAMP_FORMAT)


class StagingArea:
    """Reads and writes the extracts under ``path`` in parts of roughly ``bytes_per_part``."""

    def __init__(
        self, spark: SparkSession, path: str, bytes_per_part: int = BYTES_PER_PART
    ):
        self.spark = spark
        self.bytes_per_part = bytes_per_part
        self.path = path.rstrip("/")

    def write(
        self,
        kind: ExtractKind,
        df: DataFrame,
        stamp: str | None,
        projects_df: DataFrame | None = None,
    ) -> None:
        """Stage ``df`` as one extract per project.

        Projects in ``projects_df`` that have no rows get an empty extract, so a load does not pick up a stale one.
        Small projects are written as one file; large ones are split across tasks into parts of roughly
        ``bytes_per_part``. ``df`` is evaluated twice (to compute sizes, then to write), so materialize it first
        if it is expensive.
        """
        file_name_col = extracts.file_name(
            "project_name", kind, resolve_stamp(stamp)
        ).alias("file_name")
        records_df = df.select(
            file_name_col, extracts.format_record(kind).alias("record")
        )
        n_parts = F.expr(
            f"ceil(sum(octet_length(record)) / {self.bytes_per_part:d}) AS n_parts"
        )
        part_counts_df, max_parts = materialize_with_metrics(
            records_df.groupBy("file_name").agg(n_parts), "max(n_parts)"
        )
        large_extracts_df = materialize(part_counts_df.where("n_parts > 1"))
        part_expr = "pmod(xxhash64(record), n_parts) AS part"
        parts_df = lookup_join(
            records_df, large_extracts_df, ["file_name"], "left"
        ).selectExpr("file_name", "record", part_expr)
        if projects_df is not None:
            parts_df = union_all(
                [
                    parts_df,
                    projects_df.select(file_name_col).join(
                        part_counts_df, "file_name", "left_anti"
                    ),
                ]
            )
        # Parts of an extract that hash to the same partition share a file, so use more partitions than any extract has parts.
        n_partitions = max(get_partition_count(self.spark), 2 * (max_parts or 0))
        kind_path = f"{self.path}/kind={kind.name}"
        run_path = f"{kind_path}/run={files.next_sequence_number(self.spark, kind_path, 'run=')}"
        partitioned_df = parts_df.repartition(n_partitions, "file_name", "part").drop(
            "part"
        )
        writer = partitioned_df.write.partitionBy("file_name").option(
            "maxRecordsPerFile", _RECORDS_PER_PART
        )
        writer.text(run_path, lineSep="\r\n")
        if files.has_subfolders(self.spark, run_path):
            files.create_marker(self.spark, f"{run_path}/{_COMPLETION_MARKER}")

    def read_newest(
        self,
        kinds: Sequence[ExtractKind],
        projects: ProjectFilter = None,
        stamp: str | None = None,
    ) -> DataFrame:
        """Read the ``content`` of the latest extract per project and kind, or of the one matching ``stamp``.

        An extract can span several rows, each holding complete records. Duplicate file names resolve to the latest
        run. Extracts are selected by name alone, and runs with no selected extract are not read.
        """
        runs_by_kind = [self._complete_runs(kind) for kind in kinds]
        run_paths = [run_path for kind_runs in runs_by_kind for run_path in kind_runs]
        file_sizes = files.list_file_sizes(self.spark, self.path)
        matching_names = (
            name
            for name in file_sizes
            if any(f"_{kind.name}_" in name for kind in kinds)
        )
        delivered_sizes = {
            name: file_sizes[name]
            for name in matching_names
            if name.endswith((".csv", ".json"))
        }
        parts_df = extracts.identify_extracts(
            self._written_parts(run_paths).unionByName(
                self._delivered_files(delivered_sizes, kinds)
            )
        )
        parts_df = parts_df.where(F.col("kind").isin([kind.name for kind in kinds]))
        if stamp is not None:
            parts_df = parts_df.where(
                F.col("staged_at") == parse_extract_stamp(F.lit(resolve_stamp(stamp)))
            )
        needs_dedup = delivered_sizes or any(
            len(kind_runs) > 1 for kind_runs in runs_by_kind
        )
        parts_df = (
            _filter_latest_parts(parts_df, projects)
            if needs_dedup
            else filter_by_projects(parts_df, projects)
        )
        large_files_df = parts_df.where(F.col("n_bytes") > self.bytes_per_part)
        parts_df = repartition_if_small(
            parts_df,
            sum(files.size_in_bytes(self.spark, run_path) for run_path in run_paths),
        )
        # Spark-written parts of a JSON extract hold one small report per line.
        documents_expr = r"IF(run > 0 AND endswith(file_name, '.json'), split(content, '\r\n'), array(content))"
        parts_df = parts_df.withColumn(
            "content", F.expr(f"explode({documents_expr})")
        ).drop("run", "part", "n_bytes")
        if max(delivered_sizes.values(), default=0) <= self.bytes_per_part:
            return parts_df
        large_files_df = large_files_df.selectExpr(
            "file_name", "n_bytes", "endswith(file_name, '.json') AS is_json"
        )
        chunks_df = splitting.split_files_into_chunks(
            large_files_df,
            files.qualify_path(self.spark, self.path),
            self.bytes_per_part,
        )
        return parts_df.unionByName(extracts.identify_extracts(chunks_df))

    def _complete_runs(self, kind: ExtractKind) -> list[str]:
        kind_path = f"{self.path}/kind={kind.name}"
        run_paths = (
            f"{kind_path}/{name}" for name in files.children(self.spark, kind_path)
        )
        return [
            run_path
            for run_path in run_paths
            if files.exists(self.spark, f"{run_path}/{_COMPLETION_MARKER}")
        ]

    def _written_parts(self, run_paths: list[str]) -> DataFrame:
        if not run_paths:
            return empty(self.spark, _PARTS_SCHEMA)
        reader = self.spark.read.schema(
            "content string, kind string, run int, file_name string"
        )
        # Cap partition discovery parallelism; by default Spark launches one listing task per project.
        with session_defaults(
            self.spark, {_LISTING_PARALLELISM_KEY: str(get_partition_count(self.spark))}
        ):
            parts_df = reader.option("basePath", self.path).text(
                run_paths, wholetext=True
            )
        return parts_df.selectExpr(
            "file_name",
            "run",
            "_metadata.file_name AS part",
            "content",
            "0L AS n_bytes",
        )

    def _delivered_files(
        self, file_sizes: dict[str, int], kinds: Sequence[ExtractKind]
    ) -> DataFrame:
        """Read single-file extracts as run 0: a metadata row with ``n_bytes`` per file, plus the content of small files.

        Spark's file scan skips empty files, so the metadata rows are built separately. It also skips names that
        start with ``_`` or ``.``, so those files are read individually. Only files of the given ``kinds`` are opened.
        """
        if not file_sizes:
            return empty(self.spark, _PARTS_SCHEMA)
        metadata_df = self.spark.createDataFrame(
            [(name, 0, "", "", size) for name, size in file_sizes.items()],
            to_ddl(_PARTS_SCHEMA),
        )
        is_hidden = F.col("file_name").rlike(r"\A[_.]")
        folder_col = F.lit(files.qualify_path(self.spark, self.path))
        part_dfs = [metadata_df]
        if not all(name.startswith(("_", ".")) for name in file_sizes):
            kinds_glob = ",".join(kind.name for kind in kinds)
            binary_files_df = self.spark.read.format("binaryFile").load(
                f"{self.path}/*_{{{kinds_glob}}}_*.{{csv,json}}"
            )
            small_files_df = binary_files_df.where(
                F.col("length") <= self.bytes_per_part
            )
            contents_df = small_files_df.selectExpr(
                "substring_index(path, '/', -1)", "0", "''", "string(content)", "0L"
            )
            part_dfs.append(contents_df.toDF(*_PARTS_SCHEMA).where(~is_hidden))
        if any(name.startswith(("_", ".")) for name in file_sizes):
            hidden_files_df = metadata_df.where(
                is_hidden & (F.col("n_bytes") <= self.bytes_per_part)
            ).drop("content")
            hidden_paths_df = hidden_files_df.withColumns(
                {"folder": folder_col, "path": F.col("file_name")}
            )
            part_dfs.append(trees.with_content(hidden_paths_df).select(*_PARTS_SCHEMA))
        return union_all(part_dfs)


def _filter_latest_parts(parts_df: DataFrame, projects: ProjectFilter) -> DataFrame:
    """Keep the parts of the latest extracts. The join key includes the part to avoid skew on large projects."""
    metadata_df = filter_by_projects(parts_df.drop("content"), projects)
    recency_rank = F.expr(
        "rank() OVER (PARTITION BY project_name, kind ORDER BY staged_at DESC, run DESC)"
    )
    latest_df = materialize(
        metadata_df.withColumn("recency", recency_rank).where("recency = 1")
    )
    run_numbers = [row.run for row in latest_df.select("run").distinct().collect()]
    return parts_df.where(F.col("run").isin(run_numbers)).join(
        latest_df, ["file_name", "run", "part"], "left_semi"
    )
