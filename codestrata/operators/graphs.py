"""Connected components and reachability over many graphs at once, such as one per project.

Edges are rows with the ``group`` columns and ``source`` and ``target`` nodes. Graphs of every size use the same
joins, which need a roughly logarithmic number of iterations even on long chains; no graph is ever collected on a
single machine. Every iteration is materialised to shared storage.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, union_all
from codestrata.runtime import iterate_until_converged, materialize


def with_endpoint_labels(
    edges: DataFrame, nodes: DataFrame, group: Sequence[str], label: str = "label"
) -> DataFrame:
    """Add ``source_{label}`` and ``target_{label}`` by joining each endpoint to the ``label`` column of ``nodes``."""
    for endpoint in ("source", "target"):
        endpoint_labels = nodes.selectExpr(
            *group, f"node AS {endpoint}", f"{label} AS {endpoint}_{label}"
        )
        edges = lookup_join(edges, endpoint_labels, [*group, endpoint])
    return edges


def connected_components(
    edges: DataFrame, group: Sequence[str], seed: int = 0
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by one of its nodes. Edge direction is ignored.

    Uses randomised contraction (Bögeholz et al., 2020): every node merges into the neighbour with
    the lowest hash, which removes a constant fraction of the nodes regardless of the graph's shape.
    """
    edges = materialize(edges.select(*group, "source", "target"))
    if edges.isEmpty():
        return edges.toDF(*group, "node", "component")
    candidates_sql = "stack(4, source, source, source, target, target, target, target, source) AS (node, choice)"
    representatives = materialize(
        edges.selectExpr(*group, candidates_sql)
        .groupBy(*group, "node")
        .agg(F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS label"))
    )
    contracted_edges = (
        with_endpoint_labels(edges, representatives, group)
        .selectExpr(
            *group,
            "least(source_label, target_label) AS source",
            "greatest(source_label, target_label) AS target",
        )
        .where("source <> target")
        .distinct()
    )
    contracted_components = connected_components(
        contracted_edges, group, seed + 1
    ).withColumnRenamed("node", "label")
    node_components = lookup_join(
        representatives, contracted_components, [*group, "label"], "left"
    )
    return node_components.selectExpr(
        *group, "node", "coalesce(component, label) AS component"
    )


def strong_components(
    edges: DataFrame, group: Sequence[str], seed: int = 0
) -> DataFrame:
    """Return each ``node`` with its strongly connected ``component``. Omitted nodes are singleton components.

    Each node is labelled with the lowest-hashed node that reaches it and the lowest-hashed node it reaches. If the
    two labels match, they identify its component. Otherwise the component lies within the nodes that have the same
    label pair, and these subgraphs are solved recursively.
    """
    edges = materialize(
        _trim_source_and_sink_edges(materialize(edges.where("source <> target")), group)
    )
    if edges.isEmpty():
        return edges.toDF(*group, "node", "component")
    bidirectional_sql = "stack(2, true, source, target, false, target, source) AS (forwards, source, target)"
    label_pairs = (
        _propagate_min_labels(
            edges.selectExpr(*group, bidirectional_sql), [*group, "forwards"], seed
        )
        .groupBy(*group, "node")
        .agg(
            F.expr("max(label) FILTER (WHERE forwards) AS upstream"),
            F.expr("max(label) FILTER (WHERE NOT forwards) AS downstream"),
        )
    )
    resolved_nodes = label_pairs.where("upstream = downstream").selectExpr(
        *group, "node", "upstream AS component"
    )
    unresolved_nodes = label_pairs.where("upstream <> downstream").withColumn(
        "label", F.struct("upstream", "downstream")
    )
    remaining_edges = with_endpoint_labels(edges, unresolved_nodes, group).where(
        "source_label = target_label"
    )
    return resolved_nodes.unionByName(
        strong_components(remaining_edges.select(*edges.columns), group, seed + 1)
    )


def _trim_source_and_sink_edges(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Keep the edges whose endpoints both have incoming and outgoing edges. No other edge can lie on a cycle."""
    endpoints = edges.selectExpr(
        *group, "stack(2, source, 1, target, 2) AS (node, side)"
    )
    internal_nodes = (
        endpoints.groupBy(*group, "node")
        .agg(F.expr("bit_or(side) AS label"))
        .where("label = 3")
    )
    return with_endpoint_labels(edges, internal_nodes, group).select(
        *group, "source", "target"
    )


def _propagate_min_labels(edges: DataFrame, group: list[str], seed: int) -> DataFrame:
    """Label each node with the lowest-hashed node that reaches it.

    Besides its predecessors' labels, a node considers the label of its label (pointer jumping), so labels
    propagate over increasing distances instead of one edge per iteration.
    """
    min_label_sql = f"min_by(label, struct(xxhash64({seed}, label), label))"

    def update_labels(state: DataFrame) -> DataFrame:
        labels = state.drop("changed")
        augmented_edges = edges.unionByName(
            labels.selectExpr(*group, "label AS source", "node AS target")
        )
        messages = lookup_join(
            augmented_edges,
            labels.withColumnRenamed("node", "source"),
            [*group, "source"],
        )
        return (
            labels.withColumn("previous", F.col("label"))
            .unionByName(
                messages.selectExpr(*group, "target AS node", "label"),
                allowMissingColumns=True,
            )
            .groupBy(*group, "node")
            .agg(
                F.expr(f"{min_label_sql} AS label"),
                F.expr(f"{min_label_sql} <> max(previous) AS changed"),
            )
        )

    nodes = edges.selectExpr(
        *group, "explode(array(source, target)) AS node"
    ).distinct()
    return iterate_until_converged(
        nodes.withColumn("label", F.col("node")), update_labels
    )


def lowest_reaching(
    edges: DataFrame, seeds: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return each ``node`` reachable from a seed, with the lowest integer ``label`` among the seeds that reach it.

    ``seeds`` has ``node`` and ``label``. A node receives labels from its predecessors and from one ``shortcut``, whose
    ``distance`` doubles every iteration along the longest known path into the node, over any edges. Shortcuts are
    reset once they could span the largest graph, to propagate labels that arrived from side branches. They only
    accelerate convergence: the search ends when an iteration changes no label.
    """
    edges = materialize(
        edges.selectExpr(*group, "source", "target", "1L AS length").distinct()
    )
    max_edge_count = edges.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    reset_interval = max_edge_count.bit_length() + 1
    iteration_counter = count()

    def update_labels(state: DataFrame) -> DataFrame:
        if next(iteration_counter) % reset_interval == 0:
            state = state.withColumns(
                {"shortcut": F.col("node"), "distance": F.lit(0).cast("bigint")}
            )
        augmented_edges = edges.union(
            state.selectExpr(*group, "shortcut", "node", "distance")
        )
        messages = lookup_join(
            augmented_edges,
            state.withColumnRenamed("node", "source"),
            [*group, "source"],
        ).selectExpr(
            *group,
            "target AS node",
            "label",
            "shortcut",
            "distance + length AS distance",
            "height + length AS height",
        )
        return (
            union_all(
                [messages, state.selectExpr(*messages.columns, "label AS previous")]
            )
            .groupBy(*group, "node")
            .agg(
                F.expr("min(label) AS label"),
                F.expr("NOT (min(label) <=> min(previous)) AS changed"),
                F.expr("max(height) AS height"),
                F.expr("max(distance) AS distance"),
                F.expr(
                    "max_by(shortcut, struct(distance, height, shortcut)) AS shortcut"
                ),
            )
        )

    nodes = edges.selectExpr(*group, "explode(array(source, target)) AS node")
    initial_labels = (
        union_all([nodes, seeds])
        .groupBy(*group, "node")
        .agg(F.min("label").alias("label"))
    )
    final_labels = iterate_until_converged(
        initial_labels.withColumn("height", F.lit(0).cast("bigint")), update_labels
    )
    return final_labels.where("label IS NOT NULL").select(*group, "node", "label")


def compute_shortest_paths(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each ``source`` and every other ``target`` it reaches, with the shortest path length as ``steps``.

    Each iteration extends only the longest paths found so far, by any known path, which doubles the search depth.
    """
    depths = (2**level for level in count())

    def extend_paths(state: DataFrame) -> DataFrame:
        paths, depth = state.drop("changed"), next(depths)
        extensions = paths.selectExpr(
            *group, "source AS target", "target AS beyond", "steps AS more_steps"
        )
        extended_paths = lookup_join(
            paths.where(F.col("steps") == depth), extensions, [*group, "target"]
        )
        return (
            paths.union(
                extended_paths.selectExpr(
                    *group, "source", "beyond", "steps + more_steps"
                )
            )
            .where("source <> target")
            .groupBy(*group, "source", "target")
            .agg(
                F.min("steps").alias("steps"),
                (F.min("steps") == 2 * depth).alias("changed"),
            )
        )

    return iterate_until_converged(
        edges.selectExpr(*group, "source", "target", "1 AS steps"), extend_paths
    ).drop("changed")
