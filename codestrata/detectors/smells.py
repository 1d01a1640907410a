"""Detect implementation, design and architecture smells, based on the catalogue of Suryanarayana et al. (2014).

Each source root of each snapshot is analysed independently, as is every type, including nested types. Code that
is identical across versions is parsed only once. The rules define the thresholds, using conventional values.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.detectors import outline
from codestrata.detectors.rules import Rule, apply_rules, feature_names
from codestrata.frames import (
    compute_once,
    lookup_join,
    string_array,
    union_all,
    with_group_aggregates,
)
from codestrata.functions import java, paths
from codestrata.operators import graphs, snapshots, syntax
from codestrata.runtime import run_in_parallel, materialize, materialize_all
from codestrata.schemas import VERSION_KEY
from codestrata.sources.smell_reports import LEVELS

SOURCE_ROOT_KEY = [*VERSION_KEY, "source_root"]
DEEP_HIERARCHY_LEVELS = 6

IMPLEMENTATION_RULES = (
    Rule(
        "Abstract Function Call From Constructor",
        "method_name = type_name AND arrays_overlap(calls, abstract_methods)",
        "The constructor calls {array_intersect(calls, abstract_methods)[0]}",
    ),
    Rule(
        "Complex Conditional",
        "n_complex_conditions",
        "A condition joins four or more tests",
    ),
    Rule(
        "Complex Method",
        "n_decisions + 1 >= 8",
        "The cyclomatic complexity is {n_decisions + 1}",
    ),
    Rule(
        "Duplicate Code",
        "n_copies > 1 AND n_lines >= 6",
        "{n_copies} methods have these {n_lines} lines",
    ),
    Rule("Empty Catch Clause", "n_empty_catches", "A catch block holds no code"),
    Rule(
        "Long Identifier",
        "n_long_identifiers",
        "A variable or parameter has a very long name",
    ),
    Rule("Long Method", "n_lines >= 100", "The method has {n_lines} lines"),
    Rule(
        "Long Parameter List",
        "n_parameters >= 5",
        "The method has {n_parameters} parameters",
    ),
    Rule("Long Statement", "n_long_statements", "A statement is very long"),
    Rule("Magic Number", "n_magic_numbers", "A number other than 0 and 1 has no name"),
    Rule(
        "Missing Default", "n_switches_without_default", "A switch has no default case"
    ),
)

DESIGN_RULES = (
    Rule(
        "Broken Hierarchy",
        "n_unrelated_supertypes > 0",
        "The type shares no method with its supertype",
    ),
    Rule(
        "Broken Modularization",
        "type_kind = 'class' AND n_methods = 0 AND n_fields >= 5",
        "The class has {n_fields} fields and no method",
    ),
    Rule(
        "Cyclic Hierarchy",
        "n_used_subtypes > 0",
        "The type uses {n_used_subtypes} of its subtypes",
    ),
    Rule(
        "Cyclically-dependent Modularization",
        "cycle_size > 1",
        "The type is in a cycle of {cycle_size}",
    ),
    Rule(
        "Deep Hierarchy",
        "n_distant_ancestors > 0",
        f"The type has {DEEP_HIERARCHY_LEVELS} or more levels above it",
    ),
    Rule(
        "Deficient Encapsulation",
        "n_open_fields > 0",
        "The type has {n_open_fields} public variable fields",
    ),
    Rule(
        "Duplicate Abstraction", "n_namesakes > 1", "{n_namesakes} types have this name"
    ),
    Rule(
        "Feature Envy",
        "n_envious_methods",
        "A method uses far more of a parameter than of its own type",
    ),
    Rule(
        "Hub-like Modularization",
        "fan_in >= 20 AND fan_out >= 20",
        "The type uses {fan_out} and is used by {fan_in}",
    ),
    Rule(
        "Imperative Abstraction",
        "n_public_methods = 1 AND n_public_lines >= 50",
        "The only public method has {n_public_lines} lines",
    ),
    Rule(
        "Insufficient Modularization",
        "n_public_methods >= 20 OR n_methods >= 30 OR complexity >= 100",
        "The type has {n_methods} methods with a total complexity of {complexity}",
    ),
    Rule(
        "Missing Hierarchy",
        "n_type_switches > 0",
        "{n_type_switches} switches branch on a type code",
    ),
    Rule(
        "Multifaceted Abstraction",
        "n_fields >= 7 AND n_bodies >= 7 AND n_bodies - try_divide(n_field_uses, n_fields) >= 0.8 * (n_bodies - 1)",
        "{n_bodies} methods make only {n_field_uses} uses of {n_fields} fields",
    ),
    Rule(
        "Multipath Hierarchy",
        "n_redundant_supertypes > 0",
        "A supertype is also inherited through another",
    ),
    Rule(
        "Rebellious Hierarchy",
        "size(supertypes) > 0 AND n_refusals > 0",
        "The subtype refuses an operation",
    ),
    Rule(
        "Unexploited Encapsulation",
        "most_type_tests >= 3",
        "A method tests for {most_type_tests} types in turn",
    ),
    Rule(
        "Unfactored Hierarchy",
        "n_repeated_below > 0",
        "{n_repeated_below} methods are the same in several subtypes",
    ),
    Rule(
        "Unnecessary Abstraction",
        "type_kind = 'class' AND n_methods = 0 AND n_fields < 5 AND size(supertypes) = 0",
        "The class has {n_fields} fields and no method",
    ),
    Rule(
        "Unutilized Abstraction",
        "fan_in = 0 AND size(supertypes) = 0",
        "No other type uses this one",
    ),
    Rule(
        "Wide Hierarchy",
        "n_subtypes >= 10",
        "The type has {n_subtypes} direct subtypes",
    ),
)

ARCHITECTURE_RULES = (
    Rule(
        "Ambiguous Interface",
        "n_types >= 5 AND n_public_methods = 1",
        "{n_types} types offer one public method",
    ),
    Rule(
        "Cyclic Dependency",
        "cycle_size > 1",
        "The package is in a cycle of {cycle_size}",
    ),
    Rule(
        "Dense Structure",
        "root_degree > 5",
        "A package of this root has {root_degree} dependencies on average",
    ),
    Rule(
        "Feature Concentration",
        "n_clusters > 1",
        "The types form {n_clusters} unrelated clusters",
    ),
    Rule(
        "God Component",
        "n_types > 30 OR n_lines > 27000",
        "The package has {n_types} types and {n_lines} lines",
    ),
    Rule(
        "Scattered Functionality",
        "n_clients >= 5 AND n_companions > 0",
        "Just the same {n_clients} types use this package and {n_companions} others",
    ),
    Rule(
        "Unstable Dependency",
        "n_less_stable > 0",
        "The package depends on {n_less_stable} less stable ones",
    ),
)

DETECTED = feature_names(IMPLEMENTATION_RULES, DESIGN_RULES, ARCHITECTURE_RULES)


def detect_smells(files: DataFrame) -> DataFrame:
    """Detect smells in snapshot files and return them in the schema expected by :func:`smell_reports.to_reports`.

    Files outside any source root are skipped.
    """
    java_files = materialize(
        syntax.with_code_id(
            files.where(paths.is_named_java("path")).fillna({"content": ""})
        )
    )
    file_roots = snapshots.assign_source_roots(java_files.drop("content")).where(
        "source_root IS NOT NULL"
    )
    source_files = java_files.where(paths.has_java_extension("path"))
    normalized_code = compute_once(
        syntax.deduplicate_contents(source_files),
        "code",
        java.normalize_code("content"),
    ).drop("content")
    type_sources = materialize(outline.split_into_types(normalized_code))
    locations = (
        source_files.drop("content")
        .withColumnRenamed("code_id", "file_id")
        .join(file_roots, [*VERSION_KEY, "path"])
    )
    locations = lookup_join(
        locations, type_sources.select("file_id", "code_id"), ["file_id"], "left"
    )
    locations, members, declared_types = materialize_all(
        locations,
        outline.members(type_sources),
        outline.extract_declared_types(type_sources),
    )

    types = materialize(_summarize_types(locations, members, declared_types))
    dependencies = materialize(_build_dependency_edges(types))
    method_metrics, type_metrics, package_metrics = run_in_parallel(
        files.sparkSession,
        lambda: _compute_method_metrics(types, members),
        lambda: _compute_type_metrics(types, members, dependencies),
        lambda: _compute_package_metrics(types, dependencies),
    )
    type_key = [*SOURCE_ROOT_KEY, "java_package", "type_name"]
    finding_dfs = [
        apply_rules(
            package_metrics,
            ARCHITECTURE_RULES,
            *SOURCE_ROOT_KEY,
            "node AS java_package",
            "'Architecture' AS level",
        ),
        apply_rules(type_metrics, DESIGN_RULES, *type_key, "'Design' AS level"),
        apply_rules(
            method_metrics,
            IMPLEMENTATION_RULES,
            *type_key,
            "method_name",
            "'Implementation' AS level",
        ),
    ]
    report_placeholders = (
        locations.select(*SOURCE_ROOT_KEY)
        .distinct()
        .withColumn("level", F.explode(string_array(LEVELS)))
    )
    return union_all([*finding_dfs, report_placeholders]).withColumnsRenamed(
        {"label": "smell", "explanation": "cause"}
    )


def _summarize_types(
    locations: DataFrame, members: DataFrame, declared_types: DataFrame
) -> DataFrame:
    """Return one row per type in each source root, with its qualified name as ``node`` and its member aggregates."""
    member_aggregates = members.groupBy("code_id").agg(
        F.expr("flatten(collect_list(abstract_methods)) AS abstract_methods"),
        F.expr(
            "array_union(collect_set(method_name), flatten(collect_list(abstract_methods))) AS method_names"
        ),
        F.expr("count(method_name) + sum(size(abstract_methods)) AS n_methods"),
        F.expr("sum(n_public_headers) AS n_public_methods"),
        F.expr("sum(n_public_headers * n_lines) AS n_public_lines"),
        F.expr("sum(nvl2(method_name, n_decisions + 1, 0)) AS complexity"),
        F.expr("max(n_type_tests) AS most_type_tests"),
        F.expr("sum(n_type_switches) AS n_type_switches"),
        F.expr("sum(n_refusals) AS n_refusals"),
        F.expr("count(method_name) AS n_bodies"),
        F.expr(
            "count_if(n_foreign_members >= 5 AND n_foreign_members > 2 * n_used_fields) AS n_envious_methods"
        ),
        F.expr("sum(n_used_fields) AS n_field_uses"),
        F.expr("sum(n_fields) AS n_fields"),
        F.expr("sum(n_open_fields) AS n_open_fields"),
    )
    # Findings use the folder-derived package, like all package metrics, while name resolution uses the declared package.
    return (
        lookup_join(
            locations, declared_types.join(member_aggregates, "code_id"), ["code_id"]
        )
        .withColumn(
            "java_package", F.translate(paths.folder("relative_path"), "/", ".")
        )
        .withColumn("declared_package", F.coalesce("declared_package", "java_package"))
        .withColumn("node", F.concat_ws(".", "declared_package", "type_name"))
    )


def _build_dependency_edges(types: DataFrame) -> DataFrame:
    """Build the dependency edges between types in each source root, with ``inherits`` set for edges to a supertype.

    A name resolves to its explicit import, or else to a type in the file's own package or a wildcard-imported package.
    """
    explicit_imports = "filter(imports, name -> NOT endswith(name, '*'))"
    unresolved_names = f"array_except(mentions, transform({explicit_imports}, name -> substring_index(name, '.', -1)))"
    wildcard_imports = "array_append(filter(imports, name -> endswith(name, '*')), declared_package || '.*')"
    candidate_names = f"flatten(transform({wildcard_imports}, prefix -> transform({unresolved_names}, name -> replace(prefix, '*', name))))"
    candidate_edges = types.selectExpr(
        *SOURCE_ROOT_KEY,
        "node AS source",
        "java_package AS source_package",
        "supertypes",
        f"explode(array_union({explicit_imports}, {candidate_names})) AS target",
    ).selectExpr(
        "* EXCEPT (supertypes)",
        "array_contains(supertypes, substring_index(target, '.', -1)) AS inherits",
    )
    targets = types.groupBy(*SOURCE_ROOT_KEY, F.col("node").alias("target")).agg(
        F.expr("min(java_package) AS target_package")
    )
    return lookup_join(
        candidate_edges.where("source <> target"), targets, [*SOURCE_ROOT_KEY, "target"]
    ).distinct()


def _build_metric_rows(
    df: DataFrame, node: str, name: str, value: str = "1"
) -> DataFrame:
    """Build rows that each contribute ``value`` to the metric ``name`` for the node in column ``node``."""
    return df.selectExpr(
        *SOURCE_ROOT_KEY, f"{node} AS node", f"bigint({value}) AS {name}"
    )


def _aggregate_metrics(metric_dfs: list[DataFrame]) -> DataFrame:
    """Sum all metrics per node, using a single aggregation to avoid one join per metric."""
    metric_rows = union_all(metric_dfs)
    metric_names = metric_rows.columns[len(SOURCE_ROOT_KEY) + 1 :]
    return metric_rows.groupBy(*SOURCE_ROOT_KEY, "node").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_names)
    )


def _compute_scc_sizes(edges: DataFrame) -> DataFrame:
    """Return the size of each node's strongly connected component."""
    components = materialize(graphs.strong_components(edges, SOURCE_ROOT_KEY))
    return with_group_aggregates(
        components, [*SOURCE_ROOT_KEY, "component"], "count(*) AS cycle_size"
    ).drop("component")


def _compose_edges(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct endpoints of two-hop paths that follow an edge in ``first`` and then one in ``second``."""
    next_hops = second.selectExpr(
        *SOURCE_ROOT_KEY, "source AS target", "target AS beyond"
    )
    return (
        first.join(next_hops, [*SOURCE_ROOT_KEY, "target"])
        .selectExpr(*SOURCE_ROOT_KEY, "source", "beyond AS target")
        .distinct()
    )


def _compute_method_metrics(types: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per method with the metrics used by the implementation rules."""
    declaring_types = types.select(
        *SOURCE_ROOT_KEY, "code_id", "java_package", "type_name", "abstract_methods"
    )
    methods = declaring_types.join(
        members.where("method_name IS NOT NULL").drop("abstract_methods"), "code_id"
    )
    return with_group_aggregates(
        methods, [*SOURCE_ROOT_KEY, "fingerprint"], "count(*) AS n_copies"
    )


def _find_duplicate_subtype_methods(
    types: DataFrame, members: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return one row per supertype (``target``) and method of three or more lines duplicated across direct subtypes."""
    subtypes = types.selectExpr(*SOURCE_ROOT_KEY, "node AS source", "code_id").join(
        parents, [*SOURCE_ROOT_KEY, "source"]
    )
    method_fingerprints = members.where(
        "method_name IS NOT NULL AND n_lines >= 3"
    ).select("code_id", "method_name", "fingerprint")
    return (
        lookup_join(subtypes, method_fingerprints, ["code_id"])
        .groupBy(*SOURCE_ROOT_KEY, "target", "method_name", "fingerprint")
        .agg(F.expr("min(source) <> max(source) AS is_repeated"))
        .where("is_repeated")
    )


def _compute_type_metrics(
    types: DataFrame, members: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return one row per type with the inheritance and dependency metrics used by the design rules."""
    edge_key = [*SOURCE_ROOT_KEY, "source", "target"]
    parents = dependencies.where("inherits").select(*edge_key)
    grandparents = materialize(_compose_edges(parents, parents))
    distant_ancestors = reduce(
        _compose_edges, [grandparents] * (DEEP_HIERARCHY_LEVELS // 2)
    )
    used_by_parent = parents.join(
        dependencies.selectExpr(
            *SOURCE_ROOT_KEY, "target AS source", "source AS target"
        ),
        edge_key,
        "left_semi",
    )
    methods_by_type = types.groupBy(*SOURCE_ROOT_KEY, "node").agg(
        F.expr("max(array_remove(method_names, type_name)) AS methods")
    )
    edges_with_methods = graphs.with_endpoint_labels(
        parents, methods_by_type.where("size(methods) > 0"), SOURCE_ROOT_KEY, "methods"
    )
    metric_dfs = [
        _build_metric_rows(types, "node", "fan_in", "0"),
        _build_metric_rows(dependencies, "target", "fan_in"),
        _build_metric_rows(dependencies, "source", "fan_out"),
        _build_metric_rows(parents, "target", "n_subtypes"),
        _build_metric_rows(used_by_parent, "target", "n_used_subtypes"),
        _build_metric_rows(
            _find_duplicate_subtype_methods(types, members, parents),
            "target",
            "n_repeated_below",
        ),
        _build_metric_rows(
            parents.join(grandparents, edge_key), "source", "n_redundant_supertypes"
        ),
        _build_metric_rows(distant_ancestors, "source", "n_distant_ancestors"),
        _build_metric_rows(
            edges_with_methods,
            "source",
            "n_unrelated_supertypes",
            "NOT arrays_overlap(source_methods, target_methods)",
        ),
        _compute_scc_sizes(dependencies.select(*edge_key)),
    ]
    return with_group_aggregates(
        types, [*SOURCE_ROOT_KEY, "type_name"], "count(*) AS n_namesakes"
    ).join(_aggregate_metrics(metric_dfs), [*SOURCE_ROOT_KEY, "node"])


def _compute_package_client_metrics(cross_package_edges: DataFrame) -> DataFrame:
    """Count, per package, the external types that use it and the other packages with exactly the same clients."""
    clients = cross_package_edges.selectExpr(
        *SOURCE_ROOT_KEY, "target_package AS node", "source"
    ).distinct()
    client_hashes = clients.groupBy(*SOURCE_ROOT_KEY, "node").agg(
        F.expr("count(*) AS n_clients"),
        F.expr("bit_xor(xxhash64(source)) AS clientele"),
    )
    return with_group_aggregates(
        client_hashes, [*SOURCE_ROOT_KEY, "clientele"], "count(*) - 1 AS n_companions"
    ).drop("clientele")


def _compute_package_metrics(types: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return one row per package with the size, cohesion and dependency metrics used by the architecture rules."""
    cross_package_edges = dependencies.where("source_package <> target_package")
    package_edges = materialize(
        cross_package_edges.selectExpr(
            *SOURCE_ROOT_KEY, "source_package AS source", "target_package AS target"
        ).distinct()
    )
    base_metrics = materialize(
        _aggregate_metrics(
            [
                _build_metric_rows(package_edges, "target", "fan_in"),
                _build_metric_rows(package_edges, "source", "fan_out"),
                types.selectExpr(
                    *SOURCE_ROOT_KEY,
                    "java_package AS node",
                    "1L AS n_types",
                    "n_type_lines AS n_lines",
                    "n_public_methods",
                ),
            ]
        )
    )
    instability = base_metrics.withColumn(
        "instability", F.expr("try_divide(fan_out, fan_in + fan_out)")
    )
    edges_with_instability = graphs.with_endpoint_labels(
        package_edges, instability, SOURCE_ROOT_KEY, "instability"
    )
    # Density is computed per source root and reported on the package with the highest degree.
    density = base_metrics.groupBy(*SOURCE_ROOT_KEY).agg(
        F.expr("max_by(node, struct(fan_in + fan_out, node)) AS node"),
        F.expr("ceil(avg(fan_in + fan_out)) AS degree"),
    )
    intra_package_edges = dependencies.where("source_package = target_package").select(
        *SOURCE_ROOT_KEY, "source_package", "source", "target"
    )
    clusters, cycle_sizes = run_in_parallel(
        types.sparkSession,
        lambda: graphs.connected_components(
            intra_package_edges, [*SOURCE_ROOT_KEY, "source_package"]
        ),
        lambda: _compute_scc_sizes(package_edges),
    )
    return _aggregate_metrics(
        [
            base_metrics,
            _build_metric_rows(
                edges_with_instability,
                "source",
                "n_less_stable",
                "target_instability > source_instability",
            ),
            _build_metric_rows(density, "node", "root_degree", "degree"),
            _build_metric_rows(
                clusters.where("node = component"), "source_package", "n_clusters"
            ),
            cycle_sizes,
            _compute_package_client_metrics(cross_package_edges),
        ]
    )
