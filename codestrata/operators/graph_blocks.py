"""Reachability in long, narrow graphs such as commit histories, without shuffling every edge in every iteration.

The edges are partitioned into *blocks* of bounded size, regardless of graph size. A node is *shared* if it has
edges in several blocks. Each block is contracted to the paths between its shared nodes, and only the contracted
graph goes through the iterative joins of :mod:`codestrata.operators.graphs`.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, union_all
from codestrata.operators import graphs
from codestrata.runtime import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    partition_count_for_size,
)

EDGES_PER_BLOCK = 2**16


def lowest_reaching(
    edges: DataFrame, seeds: DataFrame, group: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Compute the same result as :func:`graphs.lowest_reaching`, using block contraction.

    Edges are range-partitioned into blocks by ``group`` and the ``order`` columns. ``order`` does not affect the
    result, but the better it colocates adjacent edges, the smaller the contracted graph is.
    """
    node_key = [*group, "node"]
    edges, n_edges = materialize_with_metrics(
        edges.select(*group, *order, "source", "target").distinct(), "count(*)"
    )
    partitioned_edges = edges.repartitionByRange(
        partition_count_for_size(edges.sparkSession, n_edges, EDGES_PER_BLOCK),
        *edges.columns,
    )
    blocks = materialize(
        partitioned_edges.select(
            F.spark_partition_id().alias("block"), *group, "source", "target"
        )
    )
    endpoints = blocks.selectExpr(
        "block", *group, "explode(array(source, target)) AS node"
    )
    start_nodes = materialize(
        union_all([endpoints, seeds.select(*node_key, "label")])
        .groupBy(*node_key)
        .agg(F.min("label").alias("label"), F.collect_set("block").alias("blocks"))
        .where("label IS NOT NULL OR size(blocks) > 1")
    )
    contracted_edges, shared_labels = materialize_all(
        _contract_blocks(blocks, start_nodes),
        _propagate_block_labels(blocks, start_nodes).where("is_shared"),
    )
    cross_block_labels = graphs.lowest_reaching(
        contracted_edges, shared_labels.drop("is_shared"), group
    )
    resolved_nodes = lookup_join(
        start_nodes,
        cross_block_labels.withColumnRenamed("label", "arriving"),
        node_key,
        "left",
    )
    resolved_nodes = materialize(
        resolved_nodes.selectExpr(
            *node_key, "least(label, arriving) AS label", "blocks"
        )
    )
    interior_labels = _propagate_block_labels(blocks, resolved_nodes).where(
        "NOT is_shared"
    )
    return union_all(
        [
            interior_labels,
            resolved_nodes.where("label IS NOT NULL AND size(blocks) <> 1"),
        ]
    ).select(*node_key, "label")


def _cogroup_by_block(blocks: DataFrame, start_nodes: DataFrame):
    """Cogroup each block's edges with its seeds and shared nodes."""
    block_nodes = start_nodes.selectExpr(
        "explode(blocks) AS block", "* EXCEPT (blocks)", "size(blocks) > 1 AS is_shared"
    )
    return blocks.groupBy("block").cogroup(block_nodes.groupBy("block"))


def _propagate_block_labels(blocks: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with the lowest ``label`` that reaches it within a block, and its ``is_shared`` flag."""

    def propagate_labels(edges: pa.Table, nodes: pa.Table) -> pa.Table:
        edges = edges.drop_columns("block")
        nodes = nodes.drop_columns("block")
        successors = defaultdict(list)
        labels = {}
        shared_nodes = set()
        for *key, source, target in zip(*edges.to_pydict().values()):
            successors[*key, source].append((*key, target))
        for *start, label, is_shared in zip(
            *nodes.sort_by("label").to_pydict().values()
        ):
            if is_shared:
                shared_nodes.add(tuple(start))
            stack = [] if label is None else [tuple(start)]
            while stack:
                if (node := stack.pop()) not in labels:
                    labels[node] = label
                    stack += successors[node]
        rows = [(*node, label, node in shared_nodes) for node, label in labels.items()]
        return (
            pa.table(list(zip(*rows)), schema=nodes.schema)
            if rows
            else nodes.schema.empty_table()
        )

    schema = start_nodes.selectExpr(
        "* EXCEPT (blocks)", "size(blocks) > 1 AS is_shared"
    ).schema
    return _cogroup_by_block(blocks, start_nodes).applyInArrow(propagate_labels, schema)


def _contract_blocks(blocks: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Remove non-shared nodes where that does not increase the edge count, preserving shared-node reachability."""

    def contract_block(edges: pa.Table, nodes: pa.Table) -> pa.Table:
        edges, nodes = edges.drop_columns("block"), nodes.drop_columns("block")
        shared_nodes = {
            tuple(node)
            for *node, _, is_shared in zip(*nodes.to_pydict().values())
            if is_shared
        }
        multi_block_groups = {node[:-1] for node in shared_nodes}
        predecessors = defaultdict(set)
        successors = defaultdict(set)
        for *key, source, target in zip(*edges.to_pydict().values()):
            if source != target and tuple(key) in multi_block_groups:
                successors[*key, source].add((*key, target))
                predecessors[*key, target].add((*key, source))
        worklist = [*predecessors, *successors]
        while worklist:
            node = worklist.pop()
            sources, targets = predecessors[node], successors[node]
            if node in shared_nodes or len(sources) * len(targets) > len(sources) + len(
                targets
            ):
                continue
            del predecessors[node], successors[node]
            for neighbours, adjacency, new_neighbours in (
                (sources, successors, targets),
                (targets, predecessors, sources),
            ):
                for neighbour in neighbours:
                    adjacency[neighbour] |= new_neighbours
                    adjacency[neighbour] -= {node, neighbour}
                worklist += neighbours
        remaining_edges = [
            (*source, target[-1])
            for source, targets in successors.items()
            for target in targets
        ]
        return (
            pa.table(list(zip(*remaining_edges)), schema=edges.schema)
            if remaining_edges
            else edges.schema.empty_table()
        )

    return _cogroup_by_block(blocks, start_nodes).applyInArrow(
        contract_block, blocks.drop("block").schema
    )
