"""Transitive graph analyses over commit ancestry, file renames, shared commits and package imports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, with_group_aggregates
from codestrata.functions import java
from codestrata.operators import graph_blocks, graphs
from codestrata.operators.changes import deduplicate_changes
from codestrata.operators.snapshots import extract_java_code
from codestrata.runtime import materialize
from codestrata.schemas import COMMIT_KEY, ISSUE_KEY, PROJECT_KEY, VERSION_KEY


def _with_component(
    nodes: DataFrame, node_col: str, components: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Add each node's ``component``, defaulting to the node itself if it has no assigned component."""
    joined = nodes.join(
        components.withColumnRenamed("node", node_col), [*group_cols, node_col], "left"
    )
    return materialize(
        joined.withColumn("component", F.coalesce("component", node_col))
    )


def assign_releases_by_ancestry(commits: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each distinct commit with the earliest version that has it as an ancestor, or nulls if there is none."""
    order_cols = ["commit_seq"] if "commit_seq" in commits.columns else []
    edges = commits.selectExpr(
        *PROJECT_KEY,
        *order_cols,
        "commit_hash AS source",
        "explode(array_compact(parents)) AS target",
    )
    tags = versions.selectExpr(
        *PROJECT_KEY, "commit_hash AS node", "version_seq AS label"
    )
    earliest_versions = (
        graph_blocks.lowest_reaching(edges, tags, PROJECT_KEY, order_cols)
        .withColumnsRenamed({"node": "commit_hash", "label": "version_seq"})
        .join(
            versions.select(*VERSION_KEY, "version_seq"), [*PROJECT_KEY, "version_seq"]
        )
    )
    distinct_commits = commits.select(*COMMIT_KEY).distinct()
    return distinct_commits.join(earliest_versions, COMMIT_KEY, "left").select(
        *COMMIT_KEY, "version", "version_seq"
    )


def compute_file_lineage(changes: DataFrame) -> DataFrame:
    """Return each path with its lineage: all paths connected to it by renames, identified by the minimum path."""
    change_counts = materialize(
        deduplicate_changes(
            changes,
            "coalesce(old_path, new_path) AS source",
            "IF(old_path <> new_path, new_path, NULL) AS target",
        )
        .where("source IS NOT NULL")
        .groupBy(*PROJECT_KEY, "source", "target")
        .agg(F.expr("count(*) AS n"))
    )
    # Both paths of a change belong to the same lineage, so count it at the source only to avoid double counting.
    paths = (
        change_counts.selectExpr(
            *PROJECT_KEY, "stack(2, source, n, target, 0L) AS (path, n)"
        )
        .where("path IS NOT NULL")
        .groupBy(*PROJECT_KEY, "path")
        .agg(F.expr("sum(n) AS n"))
    )
    lineages = graphs.connected_components(
        change_counts.where("target IS NOT NULL").drop("n"), PROJECT_KEY
    )
    members = _with_component(paths, "path", lineages, PROJECT_KEY)
    agg_exprs = (
        "min(path) AS lineage_path",
        "count(*) AS n_paths",
        "sum(n) AS n_changes",
    )
    return with_group_aggregates(members, [*PROJECT_KEY, "component"], *agg_exprs).drop(
        "component", "n"
    )


def find_tangled_issue_groups(links: DataFrame) -> DataFrame:
    """Return each linked issue with its group: all issues connected to it by shared commits.

    ``links`` must include ``time_spent``. Each commit adds edges from its minimum issue key (the anchor) to its other
    issues, which connects them without enumerating all pairs. The commit is counted once, at the anchor.
    """
    anchored_links = materialize(
        with_group_aggregates(links, COMMIT_KEY, "min(issue_key) AS anchor")
    )
    edges = anchored_links.where("issue_key <> anchor").selectExpr(
        *PROJECT_KEY, "anchor AS source", "issue_key AS target"
    )
    issues = anchored_links.groupBy(*ISSUE_KEY, "time_spent").agg(
        F.expr("count_if(issue_key = anchor) AS n_anchored")
    )
    components = graphs.connected_components(edges.distinct(), PROJECT_KEY)
    return with_group_aggregates(
        _with_component(issues, "issue_key", components, PROJECT_KEY),
        [*PROJECT_KEY, "component"],
        "min(issue_key) AS group_key",
        "count(*) AS n_issues",
        "sum(n_anchored) AS n_commits",
        "coalesce(sum(time_spent), 0) AS group_time",
    ).drop("component", "time_spent", "n_anchored")


def with_cycle_groups(
    nodes: DataFrame, node_col: str, edges: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Add the ``group_name`` and ``group_size`` of each node's strongly connected component."""
    members = _with_component(
        nodes, node_col, graphs.strong_components(edges, group_cols), group_cols
    )
    agg_exprs = (f"min({node_col}) AS group_name", "count(*) AS group_size")
    return with_group_aggregates(members, [*group_cols, "component"], *agg_exprs).drop(
        "component"
    )


def find_package_cycles(files: DataFrame) -> DataFrame:
    """Return each declared Java package per snapshot with its import cycle group, of size 1 if it is in no cycle."""
    headers = materialize(
        extract_java_code(files).select(
            *VERSION_KEY,
            java.declared_package("code").alias("java_package"),
            F.array_distinct(F.transform(java.imports("code"), java.qualifier)).alias(
                "imported"
            ),
        )
    ).where("java_package IS NOT NULL")
    packages = headers.select(*VERSION_KEY, "java_package").distinct()
    import_edges = headers.selectExpr(
        *VERSION_KEY, "java_package AS source", "explode(imported) AS target"
    )
    declared_packages = packages.withColumnRenamed("java_package", "target")
    dependencies = lookup_join(
        import_edges.where("source <> target").distinct(),
        declared_packages,
        [*VERSION_KEY, "target"],
    )
    return with_cycle_groups(packages, "java_package", dependencies, VERSION_KEY)
