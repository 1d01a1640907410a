"""Package-level changes between consecutive versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codestrata.functions.text import label_name
from codestrata.schemas import COMMIT_KEY, PACKAGE_VERSION_KEY, PROJECT_KEY, VERSION_KEY


def get_analysed_versions(versions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the versions that have reports, each with its ``step`` and the previous and next analysed versions."""
    version_window = Window.partitionBy(*PROJECT_KEY).orderBy("version_seq")
    return versions.join(
        reports.select(*VERSION_KEY).distinct(), VERSION_KEY, "left_semi"
    ).select(
        *VERSION_KEY,
        F.row_number().over(version_window).alias("step"),
        F.lag("version").over(version_window).alias("baseline_version"),
        F.lead("version").over(version_window).alias("next_version"),
    )


def _assign_comparison_sides(df: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Emit each row once per version comparison it belongs to, with ``after`` false on the baseline side.

    Grouping the result replaces a full outer self-join and scans ``df`` only once.
    """
    sides = comparisons.where("baseline_version IS NOT NULL").selectExpr(
        *VERSION_KEY,
        "baseline_version",
        "stack(2, version, true, baseline_version, false) AS (side, after)",
    )
    return (
        df.withColumnRenamed("version", "side")
        .join(sides, [*PROJECT_KEY, "side"])
        .drop("side")
    )


def package_metric_changes(static_metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each package's metric deltas from the previous version, where both versions have metrics."""
    measured_versions = static_metrics.select(*VERSION_KEY).distinct()
    comparisons = (
        versions.withColumnRenamed("previous_version", "baseline_version")
        .join(measured_versions, VERSION_KEY, "left_semi")
        .join(
            measured_versions.withColumnRenamed("version", "baseline_version"),
            [*PROJECT_KEY, "baseline_version"],
            "left_semi",
        )
    )
    status_sql = "CASE WHEN bool_and(after) THEN 'added' WHEN bool_or(after) THEN 'kept' ELSE 'removed' END"
    delta_aggs = [
        f"sum(IF(after, pkg_{metric}, -pkg_{metric})) AS {metric}_change"
        for metric in ("files", "loc", "cc")
    ]
    return (
        _assign_comparison_sides(static_metrics, comparisons)
        .groupBy(*PACKAGE_VERSION_KEY, "baseline_version")
        .agg(F.expr(f"{status_sql} AS status"), *map(F.expr, delta_aggs))
        .withColumnRenamed("baseline_version", "previous_version")
    )


def _normalize_smell_names(smells: DataFrame) -> DataFrame:
    return smells.where("smell IS NOT NULL").select(
        *PACKAGE_VERSION_KEY, label_name("smell").alias("smell")
    )


def _count_before_and_after(
    findings: DataFrame, analysed_versions: DataFrame
) -> DataFrame:
    """Count identical rows of ``findings`` in each analysed version and in its baseline."""
    counts = findings.groupBy(*findings.columns).agg(F.expr("count(*) AS n"))
    return (
        _assign_comparison_sides(counts, analysed_versions)
        .groupBy(*findings.columns, "baseline_version")
        .agg(
            F.expr("sum(IF(after, 0, n)) AS n_before"),
            F.expr("sum(IF(after, n, 0)) AS n_after"),
        )
    )


def compute_smell_changes(smells: DataFrame, analysed_versions: DataFrame) -> DataFrame:
    """Count the package findings introduced and removed since the previous analysed version, per version and smell."""
    return (
        _count_before_and_after(_normalize_smell_names(smells), analysed_versions)
        .groupBy(*VERSION_KEY, "smell", "baseline_version")
        .agg(
            F.expr("sum(n_before) AS n_before"),
            F.expr("sum(n_after) AS n_after"),
            F.expr("sum(greatest(n_after - n_before, 0)) AS n_introduced"),
            F.expr("sum(greatest(n_before - n_after, 0)) AS n_removed"),
        )
    )


def smell_lifetimes(smells: DataFrame, analysed_versions: DataFrame) -> DataFrame:
    """Return one row per run of consecutive analysed versions in which a package has a smell."""
    smell_key = [*PROJECT_KEY, "package", "smell"]
    run_id = F.col("step") - F.row_number().over(
        Window.partitionBy(*smell_key).orderBy("step")
    )
    return (
        _normalize_smell_names(smells)
        .distinct()
        .join(analysed_versions, VERSION_KEY)
        .withColumn("run", run_id)
        .groupBy(*smell_key, "run")
        .agg(
            F.expr("min_by(version, step) AS first_version"),
            F.expr("max_by(version, step) AS last_version"),
            F.expr("int(count(*)) AS n_versions"),
            F.expr("max_by(next_version, step) AS gone_in"),
        )
        .drop("run")
    )


def refactoring_smell_effect(
    smells: DataFrame,
    analysed_versions: DataFrame,
    refactorings: DataFrame,
    releases: DataFrame,
) -> DataFrame:
    """Summarise, per refactoring type, the change in smell count in the package versions it was applied to.

    Package versions without any refactoring are the control group, under the type ``(none)``.
    """
    smell_counts = _count_before_and_after(
        smells.select(*PACKAGE_VERSION_KEY), analysed_versions
    )
    applied_refactorings = (
        refactorings.where("refactoring_type IS NOT NULL")
        .join(releases, COMMIT_KEY)
        .select(
            *PACKAGE_VERSION_KEY,
            label_name("refactoring_type").alias("refactoring_type"),
        )
        .distinct()
    )
    return (
        smell_counts.join(applied_refactorings, PACKAGE_VERSION_KEY, "left")
        .fillna({"refactoring_type": "(none)"})
        .groupBy("refactoring_type")
        .agg(
            F.expr("count(*) AS n_cases"),
            F.expr("count_if(n_after < n_before) AS n_improved"),
            F.expr("count_if(n_after > n_before) AS n_worsened"),
            F.expr("avg(n_after - n_before) AS mean_change"),
        )
    )
