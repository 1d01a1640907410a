"""Inheritance hierarchy of the Java types in each snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, union_all
from codestrata.operators import graphs
from codestrata.runtime import repartition_by_size, materialize
from codestrata.schemas import FILE_KEY, VERSION_KEY

_QUALIFIED_NAME_SQL = "concat_ws('.', nullif(java_package, ''), {})"


def build_type_hierarchy(types: DataFrame) -> DataFrame:
    """Return each declared type with its ``full_name``, its parent, child and ancestor counts, and its ``depth``.

    The depth is the maximum shortest-path distance to an ancestor. Unresolved supertypes are ignored, a name shared
    by several types resolves to all of them, and no type is its own ancestor even in a cycle.
    """
    type_nodes = build_type_nodes(types)
    parent_edges = materialize(resolve_type_names(type_nodes, "supertypes", type_nodes))
    metric_dfs = [
        type_nodes.select(*VERSION_KEY, "node", "full_name"),
        parent_edges.groupBy(*VERSION_KEY, F.col("target").alias("node")).agg(
            F.expr("count(*) AS n_children")
        ),
        graphs.compute_shortest_paths(parent_edges, VERSION_KEY).selectExpr(
            *VERSION_KEY, "source AS node", "steps"
        ),
    ]
    return (
        repartition_by_size(
            union_all(metric_dfs).select("*", "node.*").drop("node"),
            [*FILE_KEY, "type_no"],
        )
        .groupBy(*FILE_KEY, "type_no")
        .agg(
            F.expr("max(full_name) AS full_name"),
            F.expr("count_if(steps = 1) AS n_parents"),
            F.expr("coalesce(sum(n_children), 0) AS n_children"),
            F.expr("count(steps) AS n_ancestors"),
            F.expr("coalesce(max(steps), 0) AS depth"),
        )
    )


def build_type_nodes(types: DataFrame) -> DataFrame:
    """Materialise the declared types with their ``full_name`` and the ``node`` ID used in edges."""
    full_name_sql = f"{_QUALIFIED_NAME_SQL.format('type_name')} AS full_name"
    return materialize(
        types.selectExpr("*", "struct(path, type_no) AS node", full_name_sql)
    )


def resolve_type_names(
    source_types: DataFrame, names_column: str, type_nodes: DataFrame
) -> DataFrame:
    """Return edges from each of ``source_types`` to the other ``type_nodes`` referenced in its ``names_column`` array.

    A qualified name is used as is. A simple name resolves to the first import of that name, otherwise to a type
    declared in the same package, otherwise to one in the first wildcard-imported package that declares it.
    """
    candidate_names_sql = f"""CASE WHEN contains(name, '.') THEN array(name)
        WHEN exists(imports, each -> endswith(each, '.' || name))
            THEN slice(filter(imports, each -> endswith(each, '.' || name)), 1, 1)
        ELSE array_prepend(
            transform(filter(imports, each -> endswith(each, '*')), each -> replace(each, '*', name)),
            {_QUALIFIED_NAME_SQL.format("name")}) END"""
    candidates = source_types.selectExpr(
        "*", f"explode({names_column}) AS name"
    ).selectExpr(
        *VERSION_KEY,
        "node AS source",
        "name",
        f"posexplode({candidate_names_sql}) AS (preference, full_name)",
    )
    matches = lookup_join(
        candidates,
        type_nodes.selectExpr(*VERSION_KEY, "full_name", "node AS target"),
        [*VERSION_KEY, "full_name"],
    )
    rank = F.expr(
        "rank() OVER (PARTITION BY project_name, version, source, name ORDER BY preference)"
    )
    best_matches = matches.withColumn("rank", rank).where(
        "rank = 1 AND source <> target"
    )
    return best_matches.select(*VERSION_KEY, "source", "target").distinct()
