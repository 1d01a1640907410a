"""DataFrame utilities shared by sources and operators."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.schemas import PROJECT_KEY, Schema


@dataclass(frozen=True)
class AllProjectsExcept:
    """A project filter that selects all projects except the ``excluded`` ones."""

    excluded: DataFrame


ProjectFilter = Sequence[str] | DataFrame | AllProjectsExcept | None


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal in a single call, regardless of its length."""
    literals = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return F.expr(f"CAST(array({', '.join(literals)}) AS array<string>)")


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compute_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With ``withColumn``, Spark inlines the expression into every downstream filter on it. It cannot inline the
    output of a generator, so the value is wrapped in a single-element ``explode``.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def first_row_per_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by the SQL expression ``order_by``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return rows.withColumn("_rank", F.expr(rank_sql)).where("_rank = 1").drop("_rank")


def pre_deduplicate(rows: DataFrame, key: str, max_keys: int = 2**18) -> DataFrame:
    """Drop wide rows whose ``key`` was recently seen in the same task. Must be followed by an exact ``dropDuplicates``.

    ``dropDuplicates`` alone would sort every input partition in full. This streams rows and caches about ``max_keys`` keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            if len(seen) > max_keys:
                seen.clear()
            index_by_new_key = {
                value: index
                for index, value in enumerate(batch[key].to_pylist())
                if value not in seen
            }
            seen.update(index_by_new_key)
            yield batch.take(pa.array(index_by_new_key.values(), pa.int64()))

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed on the join key, to a ``lookup`` table with few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits a hot key across
    tasks. Skew handling only applies to a join fed directly by two shuffles, and a table that was just aggregated
    by the join key is not reshuffled. The null-safe comparison forces that shuffle.
    """
    key_aliases = {name: f"_key_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_by_nearest_scope(
    rows: DataFrame, candidates: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``value_col`` to ``rows`` from the first of their ``scopes`` with exactly one candidate value for their key.

    Both DataFrames list their scopes, as in name resolution: file, then folder, then global. Rows with no such scope
    are dropped. Candidates are aggregated first, which avoids a many-to-many join however many share a key.
    """
    by_scope = candidates.selectExpr(
        *key, value_col, "explode(scopes) AS scope"
    ).groupBy(*key, "scope")
    unambiguous = by_scope.agg(
        F.expr(
            f"IF(min({value_col}) = max({value_col}), min({value_col}), NULL) AS {value_col}"
        )
    ).dropna(subset=value_col)
    lookup_keys = (
        rows.select(*key, "scopes")
        .distinct()
        .selectExpr("*", "posexplode(scopes) AS (distance, scope)")
    )
    matches = lookup_join(lookup_keys, unambiguous, [*key, "scope"]).groupBy(
        *key, "scopes"
    )
    return lookup_join(
        rows,
        matches.agg(F.min_by(value_col, "distance").alias(value_col)),
        [*key, "scopes"],
    ).drop("scopes")


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Add SQL aggregates over each row's group, or over all rows. Unlike a window, this scales to any group size."""
    if not group_cols:
        return rows.withColumns(
            {
                agg_df.columns[0]: agg_df.scalar()
                for agg_df in map(rows.selectExpr, agg_exprs)
            }
        )
    return lookup_join(
        rows, rows.groupBy(*group_cols).agg(*map(F.expr, agg_exprs)), group_cols
    )


def split_large_groups(
    rows: DataFrame, group_cols: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Add a ``part`` column that hashes each group into buckets of about ``rows_per_part`` rows, small enough to collect."""
    with_part_counts = with_group_aggregates(
        rows, group_cols, f"ceil(count(*) / {rows_per_part:d}) AS _n_parts"
    )
    return with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64(*rows.columns), "_n_parts").cast("int")
    ).drop("_n_parts")


def filter_by_projects(rows: DataFrame, projects: ProjectFilter) -> DataFrame:
    """Filter rows to the selected projects, given as names or a DataFrame with ``project_name``. None keeps all rows."""
    if projects is None:
        return rows
    if isinstance(projects, AllProjectsExcept):
        return lookup_join(rows, projects.excluded, PROJECT_KEY, "left_anti")
    if isinstance(projects, DataFrame):
        return lookup_join(
            rows, projects.select(*PROJECT_KEY), PROJECT_KEY, "left_semi"
        )
    return rows.where(F.col("project_name").isin(list(projects)))
