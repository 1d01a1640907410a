"""Detect refactorings from the full contents of a commit's files and return them as refactoring table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.detectors.declared import detect_declaration_changes
from codestrata.detectors.extractions import extractions
from codestrata.detectors.packages import package_refactorings
from codestrata.detectors.signatures import detect_signature_changes
from codestrata.detectors.structure import detect_structure_changes
from codestrata.detectors.variables import (
    detect_replaced_attributes,
    detect_variable_changes,
)
from codestrata.frames import union_all
from codestrata.functions import paths
from codestrata.operators import syntax
from codestrata.operators.method_pairs import PAIR_KEY, MethodPairs
from codestrata.operators.type_pairs import type_pairs
from codestrata.runtime import run_in_parallel, materialize
from codestrata.schemas import CHANGE_KEY, COMMIT_KEY, WAREHOUSE_SCHEMAS


def detect_whole_text_refactorings(
    revisions: DataFrame, commits: DataFrame
) -> DataFrame:
    """Run all detectors based on method and type pairs, reporting each finding once against its old file.

    ``commits`` provides each commit's ``commit_seq``, which is used to determine when a package becomes empty.
    """
    spans = materialize(syntax.extract_revision_spans(revisions))
    spark = revisions.sparkSession
    methods = MethodPairs(revisions, spans)
    declared_types = methods.types()
    edited_methods, types, declaration_changes, package_changes = run_in_parallel(
        spark,
        lambda: methods.edited,
        lambda: type_pairs(declared_types),
        lambda: materialize(detect_declaration_changes(revisions, spans)),
        lambda: materialize(package_refactorings(revisions, commits)),
    )
    variable_changes, structure_changes, extraction_changes = run_in_parallel(
        spark,
        lambda: materialize(detect_variable_changes(edited_methods)),
        lambda: materialize(detect_structure_changes(types, methods.pairs)),
        lambda: materialize(extractions(edited_methods, methods.unpaired)),
    )
    signature_changes = _reconcile_findings(
        detect_signature_changes(edited_methods, variable_changes), declaration_changes
    )
    detector_outputs = [
        (structure_changes, "concat(old_name, ' to ', new_name)"),
        (extraction_changes, "concat(name, ' in method ', method_name)"),
        (
            variable_changes.union(detect_replaced_attributes(edited_methods)),
            "concat(old_names, ' to ', new_names)",
        ),
        (signature_changes, "ltrim(concat(subject, ' in method ', old_method_no))"),
        (
            declaration_changes.withColumnRenamed("file_no", "old_file_no"),
            "ltrim(concat(subject, ' for ', name))",
        ),
    ]
    label_sql = "initcap(replace(refactoring_type, '_', ' ')) AS refactoring_type"
    findings = union_all(
        df.selectExpr(
            *COMMIT_KEY,
            "old_file_no AS file_no",
            label_sql,
            f"{detail_sql} AS refactoring_detail",
        )
        for df, detail_sql in detector_outputs
    )
    with_paths = findings.join(
        revisions.selectExpr(*CHANGE_KEY, "old_path AS refactoring_path"), CHANGE_KEY
    )
    column_mapping = {
        "path": "refactoring_path",
        "label": "refactoring_type",
        "explanation": "refactoring_detail",
    }
    with_paths = union_all(
        [with_paths, package_changes.withColumnsRenamed(column_mapping)]
    )
    return with_paths.withColumn("package", paths.folder("refactoring_path")).select(
        *WAREHOUSE_SCHEMAS["refactoring_miner"]
    )


def _reconcile_findings(
    signature_changes: DataFrame, declaration_changes: DataFrame
) -> DataFrame:
    """Merge a method's added and removed exceptions into a change, and drop type changes due to parameter annotations."""
    is_added, is_removed = (
        f"refactoring_type = '{action}_thrown_exception_type'"
        for action in ("add", "remove")
    )
    has_both = " AND ".join(
        f"bool_or({condition}) OVER (PARTITION BY {', '.join(PAIR_KEY)})"
        for condition in (is_added, is_removed)
    )
    annotation_changes = declaration_changes.where(
        "endswith(refactoring_type, '_parameter_annotation')"
    ).selectExpr(
        *COMMIT_KEY,
        "file_no AS old_file_no",
        "'change_parameter_type' AS refactoring_type",
        "name AS subject",
    )
    label = F.expr(
        f"IF(swaps AND {is_added}, 'change_thrown_exception_type', refactoring_type)"
    )
    merged = signature_changes.withColumn("swaps", F.expr(has_both)).where(
        f"NOT (swaps AND {is_removed})"
    )
    return merged.withColumn("refactoring_type", label).join(
        annotation_changes, annotation_changes.columns, "left_anti"
    )
