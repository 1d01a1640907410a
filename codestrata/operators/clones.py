"""Code clone detection: find token sequences in method bodies that are duplicated within a snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, lookup_join
from codestrata.functions import paths
from codestrata.operators import blocks, syntax
from codestrata.runtime import (
    materialize,
    materialize_with_metrics,
    session_defaults,
    partition_count_for_size,
)
from codestrata.schemas import FILE_KEY, VERSION_KEY

WINDOW_TOKENS = 30
WINDOWS_PER_TASK = 2**20
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def detect_code_clones(
    files: DataFrame, window_tokens: int = WINDOW_TOKENS
) -> DataFrame:
    """Return each maximal token run covered by duplicate windows in the body of an outermost method.

    A window is a duplicate if the same ``window_tokens`` tokens occur at another position in any method body of the
    snapshot. Whitespace and comments are ignored; identifiers and literals must match. ``first_token`` is the 1-based
    position within the body, and ``n_places`` is the highest occurrence count of any window in the run.

    Windows are counted by a 96-bit hash rather than compared pairwise, so very common clones add no extra cost.
    """
    if window_tokens < 1:
        raise ValueError(f"a window needs at least one token, got {window_tokens}")
    sources = syntax.with_code_id(files.where(paths.has_java_extension("path")))
    file_methods = lookup_join(
        sources.select(*FILE_KEY, "code_id"),
        _extract_method_bodies(sources, window_tokens),
        ["code_id"],
    )
    methods_with_id = file_methods.drop("code_id").withColumn(
        "body", F.monotonically_increasing_id()
    )
    window_count_sql = f"size(hashes) - {window_tokens:d} + 1"
    bodies, n_windows = materialize_with_metrics(
        methods_with_id, f"sum({window_count_sql})"
    )
    n_partitions = partition_count_for_size(
        files.sparkSession, n_windows, WINDOWS_PER_TASK
    )

    # Windows are several times larger than their tokens, so repartition first and explode in the tasks that count them.
    repartitioned = bodies.repartition(n_partitions, "body")
    window_sql = f"slice(hashes, start + 1, {window_tokens:d})"
    windows = repartitioned.selectExpr(
        *VERSION_KEY,
        "body",
        "hashes",
        f"explode(sequence(0, {window_count_sql} - 1)) AS start",
    ).selectExpr(
        "body",
        "start",
        f"xxhash64(project_name, version, xxhash64({window_sql})) AS wide",
        f"hash({window_sql}) AS narrow",
    )
    duplicate_windows = (
        windows.groupBy("wide", "narrow")
        .agg(F.expr("count(*) AS n_places"))
        .where("n_places > 1")
    )
    over_clause = "OVER (PARTITION BY body ORDER BY start)"
    runs = (
        lookup_join(windows, duplicate_windows, ["wide", "narrow"])
        .selectExpr(
            "body",
            "start",
            "n_places",
            f"start - lag(start) {over_clause} > {window_tokens:d} AS follows_gap",
        )
        .withColumn("run", F.expr(f"count_if(follows_gap) {over_clause}"))
        .groupBy("body", "run")
        .agg(
            F.expr(
                f"struct(min(start) AS start, max(start) + {window_tokens:d} AS stop, max(n_places) AS n) AS span"
            )
        )
        .groupBy("body")
        .agg(F.collect_list("span").alias("runs"))
    )
    # Unlike an explicit repartition, this setting preserves partial aggregation and skew handling for hot keys.
    with session_defaults(
        files.sparkSession, {_INITIAL_PARTITIONS_CONF: str(n_partitions)}
    ):
        runs = materialize(runs)
    clone_struct_sql = """struct(run.start + 1 AS first_token, method_name, run.stop - run.start AS n_tokens,
        lines[run.start] AS first_line, lines[run.stop - 1] AS last_line, run.n AS n_places)"""
    return bodies.join(runs, "body").selectExpr(
        *FILE_KEY, "method_no", f"inline(transform(runs, run -> {clone_struct_sql}))"
    )


def _extract_method_bodies(sources: DataFrame, window_tokens: int) -> DataFrame:
    """Return token ``hashes`` and ``lines`` for each outermost method at least one window long, per distinct source."""
    eligible_methods_sql = f"filter(methods, method -> NOT method.is_nested AND method.close - method.open > {window_tokens:d})"
    tokens, lines = (
        blocks.between(column, "method.open", "method.close")
        for column in ("tokens", "lines")
    )
    body_struct_sql = f"""struct(method.method_no, tokens[method.name_at] AS method_name, {lines} AS lines,
        transform({tokens}, token -> xxhash64(token)) AS hashes)"""
    spans = compute_once(
        syntax.with_spans(syntax.tokenized(sources)), "lines", F.col("lines")
    )
    return spans.selectExpr(
        "code_id",
        f"inline(transform({eligible_methods_sql}, method -> {body_struct_sql}))",
    )
