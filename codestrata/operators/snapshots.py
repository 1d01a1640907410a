"""Packages, source roots and size metrics of source snapshots. A snapshot is a project's files at one version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, lookup_join
from codestrata.functions import java, paths
from codestrata.schemas import PACKAGE_VERSION_KEY, PROJECT_KEY, VERSION_KEY


def _filter_java_paths(files: DataFrame) -> DataFrame:
    return files.where(paths.is_named_java("path")).withColumn(
        "normal_path", paths.forward_slashes("path")
    )


def list_java_files(files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``package`` of every file whose name ends in ``java``."""
    return _filter_java_paths(files).select(
        *VERSION_KEY, "path", paths.folder("normal_path").alias("package")
    )


def list_java_packages(files: DataFrame) -> DataFrame:
    """Return the directories that directly contain Java files, with the Java file count of each."""
    return (
        list_java_files(files)
        .groupBy(*VERSION_KEY, "package")
        .agg(F.expr("count(*) AS n_java_files"))
    )


def source_roots(files: DataFrame) -> DataFrame:
    """Return the distinct source roots: each Java file's directory up to the ``/java/`` of its last ``/java/org/``."""
    root = F.regexp_extract(paths.folder("normal_path"), r"(?s)\A(.*/java/)org/", 1)
    return (
        _filter_java_paths(files)
        .select(*VERSION_KEY, root.alias("source_root"))
        .where("source_root <> ''")
        .distinct()
    )


def assign_source_roots(files: DataFrame) -> DataFrame:
    """Return each Java file with its deepest enclosing source root and relative path, or nulls if no root matches.

    Each path is exploded into its prefixes that end in ``/java/``, which makes the longest-prefix match an equi-join.
    """
    prefixes_sql = """transform(
        filter(sequence(1, size(steps)), depth -> depth < size(steps) AND element_at(steps, depth) = 'java'),
        depth -> array_join(slice(steps, 1, depth), '/') || '/')"""
    candidate_prefixes = (
        _filter_java_paths(files)
        .withColumn("steps", F.split("normal_path", "/"))
        .selectExpr(*VERSION_KEY, "path", f"explode_outer({prefixes_sql}) AS prefix")
    )
    roots = source_roots(files).selectExpr(
        *VERSION_KEY, "source_root AS prefix", "length(source_root) AS depth"
    )
    longest_matches = (
        lookup_join(candidate_prefixes, roots, [*VERSION_KEY, "prefix"], "left")
        .groupBy(*VERSION_KEY, "path")
        .agg(F.expr("max(depth) AS depth"))
    )
    return longest_matches.withColumn(
        "normal_path", paths.forward_slashes("path")
    ).selectExpr(
        *VERSION_KEY,
        "path",
        "left(normal_path, depth) AS source_root",
        "substr(normal_path, depth + 1) AS relative_path",
    )


def extract_java_code(files: DataFrame) -> DataFrame:
    """Return the ``.java`` files with ``content`` replaced by normalized ``code``."""
    java_files = files.where(paths.has_java_extension("path"))
    return compute_once(java_files, "code", java.normalize_code("content")).drop(
        "content"
    )


def file_metrics(files: DataFrame) -> DataFrame:
    """Compute lines of code, token count, cyclomatic complexity and method names per ``.java`` file, with no shuffle."""
    return compute_once(
        extract_java_code(files), "methods", java.method_names("code")
    ).select(
        *VERSION_KEY,
        "path",
        java.code_lines("code").alias("nloc"),
        java.token_count("code").alias("token_count"),
        (java.count_decision_points("code") + F.size("methods")).alias("ccn"),
        "methods",
    )


def normalize_file_measures(file_measures: DataFrame) -> DataFrame:
    """Deduplicate the analyser's metrics and make paths repository-relative, dropping files outside the repository."""
    relative_path = paths.to_repository_relative(
        paths.forward_slashes("path"), "project_name"
    )
    return compute_once(file_measures.distinct(), "path", relative_path).where(
        "path IS NOT NULL"
    )


def compute_package_metrics(file_measures: DataFrame) -> DataFrame:
    """Aggregate file metrics into sums and means for each directory that directly contains a Java file.

    All files directly in such a directory are included, Java or not, and null metrics are treated as 0.
    """
    sum_cols = {"pkg_loc": "nloc", "pkg_tokens": "token_count", "pkg_cc": "ccn"}
    return (
        file_measures.withColumn("package", paths.folder(paths.forward_slashes("path")))
        .groupBy(*PACKAGE_VERSION_KEY)
        .agg(
            F.bool_or(paths.is_named_java("path")).alias("holds_java"),
            F.expr("count(*) AS pkg_files"),
            *(
                F.expr(f"coalesce(sum({metric}), 0) AS {alias}")
                for alias, metric in sum_cols.items()
            ),
        )
        .where("holds_java")
        .selectExpr(
            "* EXCEPT (holds_java)",
            *(
                f"pkg_{metric} / pkg_files AS pkg_average_{metric}"
                for metric in ("loc", "cc", "tokens")
            ),
        )
    )


def select_versions_to_analyse(
    versions: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Return the versions of declared projects, excluding those in the current declaration's ``omit_versions``."""
    declared_versions = versions.join(
        declarations.select(*PROJECT_KEY, "omit_versions"), PROJECT_KEY
    )
    return declared_versions.where(
        "array_contains(omit_versions, version) IS NOT TRUE"
    ).select(*VERSION_KEY)
