"""Detect parameters, variables and attributes that a commit renames, splits, merges or converts to another kind.

A name's *kind* in a method is parameter, variable or attribute of the enclosing type, in that order of precedence.
"""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.detectors.signatures import parameters
from codestrata.frames import compute_once
from codestrata.operators.matching import SIDE_PREDICATES
from codestrata.operators.method_pairs import PAIR_KEY
from codestrata.schemas import COMMIT_KEY

_KIND_CHANGE_LABELS = {
    ("variable", "parameter"): "parameterize_variable",
    ("attribute", "parameter"): "parameterize_attribute",
    ("variable", "attribute"): "replace_variable_with_attribute",
    ("attribute", "variable"): "replace_attribute_with_variable",
}
_KINDS = ("parameter", "variable", "attribute")


def detect_variable_changes(edited_methods: DataFrame) -> DataFrame:
    """Return one row per finding, with its ``refactoring_type`` and comma-separated ``old_names`` and ``new_names``.

    A renamed, split or merged attribute belongs to no single method, so its ``old_method_no`` is 0.
    """
    pairs = _with_names(edited_methods)
    removed_sql, added_sql = (
        f"array_except({_names(side)}, {_names(other_side)})"
        for side, other_side in permutations(SIDE_PREDICATES)
    )
    action_sql = (
        "CASE WHEN n_old > 1 THEN 'merge' WHEN n_new > 1 THEN 'split' ELSE 'rename' END"
    )
    replacements = _find_name_replacements(pairs, removed_sql, added_sql).where(
        "n_old = 1 OR n_new = 1"
    )
    return (
        _to_findings(replacements, action_sql)
        .union(_detect_kind_changes(pairs))
        .distinct()
    )


def detect_replaced_attributes(edited_methods: DataFrame) -> DataFrame:
    """Detect removed attributes replaced by an existing one, in the schema of :func:`detect_variable_changes`."""
    removed_sql = f"array_except(old_attributes, {_names('new')})"
    retained_sql = "array_intersect(old_attributes, new_attributes)"
    replacements = _find_name_replacements(
        _with_names(edited_methods), removed_sql, retained_sql
    ).where("kind = 'attribute' AND n_old = 1 AND n_new = 1")
    return _to_findings(replacements, "'replace'").distinct()


def _with_names(edited_methods: DataFrame) -> DataFrame:
    fields = ("after_name", "variables", "attributes", "statements")
    pairs = edited_methods.selectExpr(
        *PAIR_KEY,
        *(
            f"{side}.{field} AS {side}_{field}"
            for side in SIDE_PREDICATES
            for field in fields
        ),
    )
    for side in SIDE_PREDICATES:
        pairs = compute_once(
            pairs, f"{side}_parameters", parameters(F.col(f"{side}_after_name"))["name"]
        )
    return pairs


def _variable_kind_sql(side: str, name: str) -> str:
    cases = (
        f"WHEN array_contains({side}_{kind}s, {name}) THEN '{kind}'" for kind in _KINDS
    )
    return f"CASE {' '.join(cases)} END"


def _names(side: str) -> str:
    return f"concat({', '.join(f'{side}_{kind}s' for kind in _KINDS)})"


def _find_name_replacements(
    pairs: DataFrame, old_names_sql: str, new_names_sql: str
) -> DataFrame:
    """Match a method's removed and added statements that differ only by a sequence of old names versus new names.

    Masking each such sequence out of its statement makes this an equi-join on the remaining tokens.
    """
    removed = _mask_name_sequences(pairs, "old", "new", old_names_sql)
    added = _mask_name_sequences(pairs, "new", "old", new_names_sql)
    return removed.join(added, [*PAIR_KEY, "kind", "before", "after"])


def _to_findings(replacements: DataFrame, action_sql: str) -> DataFrame:
    method_no_sql = "IF(kind = 'attribute', 0, old_method_no) AS old_method_no"
    label_sql = f"concat({action_sql}, '_', kind) AS refactoring_type"
    return replacements.selectExpr(
        *COMMIT_KEY, "old_file_no", method_no_sql, label_sql, "old_names", "new_names"
    )


def _mask_name_sequences(
    pairs: DataFrame, side: str, other_side: str, names_sql: str
) -> DataFrame:
    """Split statements unique to ``side`` around each comma-separated sequence of same-kind names in ``names_sql``."""
    in_sequence = "kinds[at] <=> kind AND (at = start OR tokens[at - 1] = ',')"
    flags_sql = f"array_append(transform(sequence(start, size(tokens) - 1, 2), at -> {in_sequence}), false)"
    kinds_sql = f"transform(tokens, token -> IF(array_contains(own_names, token), {_variable_kind_sql(side, 'token')}, NULL))"
    return (
        compute_once(pairs, "own_names", F.expr(names_sql))
        .where("size(own_names) > 0")
        .withColumn(
            "statement",
            F.expr(
                f"explode(array_except({side}_statements, {other_side}_statements))"
            ),
        )
        .transform(compute_once, "tokens", F.split("statement", "\n"))
        .transform(compute_once, "kinds", F.expr(kinds_sql))
        .selectExpr(*PAIR_KEY, "tokens", "kinds", "posexplode(kinds) AS (start, kind)")
        .where("kind IS NOT NULL")
        .withColumn(
            "n",
            F.expr(
                f"explode(sequence(1, int(array_position({flags_sql}, false)) - 1))"
            ),
        )
        .selectExpr(
            *PAIR_KEY,
            "kind",
            "slice(tokens, 1, start) AS before",
            "slice(tokens, start + 2 * n, size(tokens)) AS after",
            f"array_join(slice(tokens, start + 1, 2 * n - 1), '') AS {side}_names",
            f"n AS n_{side}",
        )
    )


def _detect_kind_changes(pairs: DataFrame) -> DataFrame:
    """Detect names that are used in both method bodies but whose kind changed."""
    cases = (
        f"WHEN '{old_kind} {new_kind}' THEN '{label}'"
        for (old_kind, new_kind), label in _KIND_CHANGE_LABELS.items()
    )
    label_sql = f"CASE concat_ws(' ', {_variable_kind_sql('old', 'name')}, {_variable_kind_sql('new', 'name')}) {' '.join(cases)} END"
    old_used_sql, new_used_sql = (
        rf"array_intersect({_names(side)}, split(array_join({side}_statements, '\n'), '\n'))"
        for side in SIDE_PREDICATES
    )
    return (
        pairs.withColumn(
            "name", F.expr(f"explode(array_intersect({old_used_sql}, {new_used_sql}))")
        )
        .selectExpr(
            *PAIR_KEY,
            f"{label_sql} AS refactoring_type",
            "name AS old_names",
            "name AS new_names",
        )
        .where("refactoring_type IS NOT NULL")
    )
