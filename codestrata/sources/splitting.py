"""Read a large CSV extract or JSON report in parallel.

Spark's built-in readers process a multiline file in a single task. This module first scans the file's byte ranges in
parallel to find record boundaries, then reads the *chunks* between those boundaries. A CSV chunk contains whole
records. A report chunk contains whole commits and is wrapped as a standalone report. Only offsets are shuffled, and
no value is larger than one range plus one record.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.runtime import materialize, get_partition_count
from codestrata.sources import record_bounds, refactoring_reports, trees
from codestrata.sources.record_bounds import Move, find_commit_list_start, cuts, moves

cloudpickle.register_pickle_by_value(record_bounds)

RANGE_BYTES = 8 * 2**20
# A report is only split if its commits array starts within this many bytes.
HEAD_BYTES = 2**20

_RANGE_COLUMNS = ["file_name", "is_json", "n_bytes", "start", "stop"]
# The empty objects are padding and yield no commits. They ensure a stray comma at a chunk boundary fails validation.
_CHUNK_TEXT_SQL = """concat(
    IF(is_json AND start > 0, '{"commits": [{},', ''), string(data), IF(is_json AND stop < n_bytes, '{}]}', ''))"""

Reader = Callable[[DataFrame], DataFrame]
"""Adds a ``data`` column with the bytes from ``start`` to ``stop`` of each row's ``file_name``."""


def split_files_into_chunks(
    files_df: DataFrame, base_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split files under ``base_dir`` into chunks, returning the ``file_name`` and ``content`` of each chunk.

    ``files_df`` lists the files by ``file_name``, ``n_bytes`` and ``is_json``. Reports are all-or-nothing: if any chunk
    of a report is invalid, only the first invalid chunk is returned.
    """

    def read_ranges(ranges_df: DataFrame) -> DataFrame:
        return _repartition_ranges(ranges_df).withColumn(
            "data", trees.read_range(F.lit(base_dir), "file_name", "start", "stop")
        )

    return _pieces(files_df, read_ranges, range_bytes)


def split_values_into_chunks(
    extracts_df: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Like :func:`split_files_into_chunks`, but for files stored in a table as ``file_name`` and ``content``.

    Each value is scanned whole but parsed in parallel. Values that fit in one range are returned unchanged.
    """
    sized_df = extracts_df.selectExpr(
        "file_name", "content", "bigint(coalesce(octet_length(content), 0)) AS n_bytes"
    )
    if sized_df.where(F.col("n_bytes") > range_bytes).isEmpty():
        return sized_df.drop("n_bytes")
    large_df = materialize(sized_df.where(F.col("n_bytes") > range_bytes))

    def read_ranges(ranges_df: DataFrame) -> DataFrame:
        ranges_by_file_df = ranges_df.groupBy("file_name").agg(
            F.collect_list(F.struct(*ranges_df.columns)).alias("ranges")
        )
        slice_sql = "struct(each, substr(bytes, int(each.start) + 1, int(each.stop - each.start)) AS data)"
        contents_df = large_df.selectExpr("file_name", "binary(content) AS bytes").join(
            ranges_by_file_df, "file_name"
        )
        return _repartition_ranges(
            contents_df.selectExpr(
                f"inline(transform(ranges, each -> {slice_sql}))"
            ).select("each.*", "data")
        )

    files_df = large_df.selectExpr(
        "file_name", "n_bytes", "endswith(file_name, '.json') AS is_json"
    )
    return (
        sized_df.where(F.col("n_bytes") <= range_bytes)
        .drop("n_bytes")
        .union(_pieces(files_df, read_ranges, range_bytes))
    )


def _pieces(files_df: DataFrame, read_ranges: Reader, range_bytes: int) -> DataFrame:
    if range_bytes < 1:
        raise ValueError(f"a range needs at least one byte, got {range_bytes}")
    bounds_df = materialize(
        _compute_chunk_bounds(
            materialize(_with_first_record_offset(files_df, read_ranges)),
            read_ranges,
            range_bytes,
        )
    )
    reports_df = read_ranges(bounds_df.where("is_json")).selectExpr(
        "file_name", "start", f"{_CHUNK_TEXT_SQL} AS report"
    )
    invalid_df = refactoring_reports.parse(reports_df).where("commits IS NULL")
    first_invalid_df = materialize(
        invalid_df.groupBy("file_name").agg(F.min("start").alias("damaged_at"))
    )
    output_bounds_df = (
        bounds_df.join(first_invalid_df, "file_name", "left")
        .where("coalesce(damaged_at, start) = start")
        .select(*_RANGE_COLUMNS)
    )
    return read_ranges(output_bounds_df).selectExpr(
        "file_name", f"{_CHUNK_TEXT_SQL} AS content"
    )


def _with_first_record_offset(files_df: DataFrame, read_ranges: Reader) -> DataFrame:
    """Add ``first``, the offset of each file's first record, or null for a report that cannot be split."""

    def find_first_offsets(heads: pa.Array) -> pa.Array:
        return pa.array(
            [find_commit_list_start(head.as_py()) for head in heads], pa.int64()
        )

    head_ranges_df = files_df.selectExpr(
        *_RANGE_COLUMNS[:3], "0L AS start", f"least(n_bytes, {HEAD_BYTES}) AS stop"
    )
    reports_df = read_ranges(head_ranges_df.where("is_json")).select(
        *_RANGE_COLUMNS[:3],
        F.arrow_udf(find_first_offsets, "bigint")("data").alias("first"),
    )
    return reports_df.union(
        files_df.where("NOT is_json").selectExpr(*_RANGE_COLUMNS[:3], "0L")
    )


def _compute_chunk_bounds(
    files_df: DataFrame, read_ranges: Reader, range_bytes: int
) -> DataFrame:
    """Compute each chunk's ``start`` and ``stop``. The per-file prefix scan only needs 12 integers per range."""

    def compute_transitions(data: pa.Array, is_json: pa.Array) -> pa.Array:
        transitions = [
            moves(range_data.as_py(), json_flag.as_py())
            for range_data, json_flag in zip(data, is_json)
        ]
        return pa.array(transitions, pa.list_(pa.list_(pa.int64())))

    def find_split_offsets(ranges: pa.Table) -> pa.Table:
        sorted_ranges = ranges.sort_by("start").to_pydict()
        transitions = (
            [Move(*values) for values in range_transitions]
            for range_transitions in sorted_ranges["moves"]
        )
        split_offsets = pa.array(
            [list(cuts(zip(sorted_ranges["start"], transitions)))], pa.list_(pa.int64())
        )
        return pa.table({"file_name": ranges["file_name"][:1], "cuts": split_offsets})

    starts_expr = f"explode(sequence(first, n_bytes - 1, {range_bytes:d})) AS start"
    ranges_df = files_df.where("first < n_bytes").selectExpr(
        *_RANGE_COLUMNS[:3], starts_expr
    )
    split_offsets_df = (
        read_ranges(
            ranges_df.withColumn("stop", F.col("start") + range_bytes).where(
                "stop < n_bytes"
            )
        )
        .select(
            "file_name",
            "start",
            F.arrow_udf(compute_transitions, "array<array<bigint>>")(
                "data", "is_json"
            ).alias("moves"),
        )
        .groupBy("file_name")
        .applyInArrow(find_split_offsets, "file_name string, cuts array<bigint>")
    )
    file_splits_df = files_df.join(split_offsets_df, "file_name", "left").withColumn(
        "cuts", F.expr("coalesce(cuts, array())")
    )
    bounds_expr = "inline(arrays_zip(array_prepend(cuts, 0L), array_append(cuts, n_bytes))) AS (start, stop)"
    return file_splits_df.selectExpr(*_RANGE_COLUMNS[:3], bounds_expr)


def _repartition_ranges(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.repartition(
        get_partition_count(ranges_df.sparkSession), "file_name", "start"
    )
