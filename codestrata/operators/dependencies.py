"""Dependencies between Java types within each snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, union_all, with_group_aggregates
from codestrata.functions import paths
from codestrata.operators import declarations, graphs, hierarchy, syntax
from codestrata.operators.syntax import (
    CLOSES,
    IS_WORD,
    OPENS,
    OPENS_TYPE,
    RUNNING_WINDOW,
    with_enclosing_scope,
)
from codestrata.runtime import materialize
from codestrata.schemas import FILE_KEY, VERSION_KEY


def build_type_dependency_graph(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the type nodes and an edge from each ``source`` type to every other ``target`` type it references.

    References come from a type's own tokens, including its supertypes and excluding nested types. The first identifier
    of a name is resolved like a supertype, and any prefix of two or more identifiers may match a fully qualified name.
    """
    nodes = hierarchy.build_type_nodes(declarations.types(files))
    sources = syntax.with_code_id(files.where(paths.has_java_extension("path")))
    references = lookup_join(
        sources.select(*FILE_KEY, "code_id"),
        _extract_referenced_names(sources),
        ["code_id"],
    )
    return nodes, materialize(
        hierarchy.resolve_type_names(
            nodes.join(references, [*FILE_KEY, "type_no"]), "names", nodes
        )
    )


def type_dependencies(files: DataFrame) -> DataFrame:
    """Return each type's ``fan_in``, ``fan_out`` and ``cycle_size``, the size of its strongly connected component."""
    nodes, edges = build_type_dependency_graph(files)
    components = materialize(graphs.strong_components(edges, VERSION_KEY))
    metric_inputs = [
        nodes.select(*VERSION_KEY, "node", "full_name"),
        edges.selectExpr(
            *VERSION_KEY, "stack(2, source, false, target, true) AS (node, is_used)"
        ),
        with_group_aggregates(
            components, [*VERSION_KEY, "component"], "count(*) AS cycle_size"
        ),
    ]
    return (
        union_all(metric_inputs)
        .select("*", "node.*")
        .groupBy(*FILE_KEY, "type_no")
        .agg(
            F.expr("max(full_name) AS full_name"),
            F.expr("count_if(is_used) AS fan_in"),
            F.expr("count_if(NOT is_used) AS fan_out"),
            F.expr("coalesce(max(cycle_size), 1) AS cycle_size"),
        )
    )


def _extract_referenced_names(sources: DataFrame) -> DataFrame:
    """Return ``names`` per distinct source and ``type_no``: every prefix of each dotted name in the type's own tokens."""

    def lag_sql(offset: int, expr: str) -> str:
        return f"lag({expr}, {offset}, false) OVER (PARTITION BY code_id ORDER BY at)"

    is_dot = "mark = '.'"
    tokens = syntax.explode_tokens(syntax.tokenized(sources)).selectExpr(
        *(
            "code_id",
            "at",
            "mark",
            "token",
            f"int(count_if(mark = 'C') {RUNNING_WINDOW}) AS type_no",
        ),
        f"{IS_WORD} AND mark <> 'C' AND NOT {lag_sql(1, "mark IN ('.', 'C')")} AS begins_name",
        f"{IS_WORD} AND {lag_sql(1, is_dot)} AND {lag_sql(2, IS_WORD)} AS continues_name",
    )
    name_start_sql = f"last(IF(continues_name, NULL, IF(begins_name, at, -1)), true) {RUNNING_WINDOW} AS name_at"
    tokens = tokens.where(f"{IS_WORD} OR {OPENS} OR {CLOSES}").selectExpr(
        "*", name_start_sql
    )
    tokens_with_block = with_enclosing_scope(
        tokens, "block", OPENS, CLOSES, f"{OPENS_TYPE} AS is_type"
    )
    tokens_with_owner = with_enclosing_scope(
        tokens_with_block,
        "owner",
        "mark = 'C'",
        f"{CLOSES} AND block.is_type IS TRUE",
        "type_no",
    )
    return (
        tokens_with_owner.where("owner IS NOT NULL AND name_at >= 0")
        .groupBy("code_id", F.col("owner.type_no").alias("type_no"), "name_at")
        .agg(F.expr("sort_array(collect_list(struct(at, token))).token AS words"))
        .withColumn(
            "name",
            F.expr(
                "explode(transform(words, (word, i) -> array_join(slice(words, 1, i + 1), '.')))"
            ),
        )
        .groupBy("code_id", "type_no")
        .agg(F.collect_set("name").alias("names"))
    )
