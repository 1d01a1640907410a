"""Detect changes to the annotations, modifiers and types of existing Java declarations in a commit.

The patterns in this module match a file's tokens, each followed by a space. Declared names are tagged with their kind,
separated by a tab.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.detectors.signatures import ACCESS_MODIFIERS, OTHER_MODIFIERS
from codestrata.frames import compute_once, lookup_join, union_all
from codestrata.functions.java import TYPE_ARGUMENTS, WORD
from codestrata.operators import syntax
from codestrata.operators.matching import SIDE_PREDICATES
from codestrata.runtime import repartition_by_size, materialize
from codestrata.schemas import CHANGE_KEY, COMMIT_KEY

_KINDS = ("class", "attribute", "variable", "parameter", "method")
_BALANCED_PARENTHESES = r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"
_ANNOTATION = (
    rf"@ (?!interface )({WORD}(?: \. {WORD})*+) ((?:{_BALANCED_PARENTHESES} )?)"
)
_DECLARATION = (
    rf"(?<=[;{{}}(,] )((?:{_ANNOTATION}|(?:{ACCESS_MODIFIERS}|{OTHER_MODIFIERS}) )*+)"
    rf"((?:{WORD} |[.@\[\]] |{TYPE_ARGUMENTS} )*+)({WORD})\t(\w++)"
    r"(?=(?: = ([^;]*+))?)"
)
_CAPTURE_GROUPS = {"prefix": 1, "type": 4, "name": 5, "kind": 6, "value": 7}
_TAGGED_TOKEN_SQL = r"""CASE
    WHEN marks[i] = 'M' THEN token || '\tmethod'
    WHEN get(marks, i - 1) = 'C' THEN token || '\tclass'
    WHEN marks[i] = 'D' THEN token || IF(array_contains(attributes, i), '\tattribute', '\tvariable')
    WHEN marks[i] = 'w' AND get(marks, i + 1) IN (',', ')')
        AND (get(marks, i - 1) IN ('w', '>', ']') OR get(marks, i - 1) || get(marks, i - 2) = '..')
        THEN token || '\tparameter'
    WHEN marks[i] = '?' AND length(token) > 2 THEN '"' || xxhash64(token)
    ELSE token END"""


def _added_entries_sql(
    entries_template: str, side: str = "new", other_side: str = "old"
) -> str:
    return f"array_except({entries_template.format(side)}, {entries_template.format(other_side)})"


def _removed_entries_sql(entries_template: str) -> str:
    return _added_entries_sql(entries_template, "old", "new")


_ANNOTATIONS = "map_keys({}.annotations)"
_MODIFIERS = "{}.modifiers"
_MODIFIED_ANNOTATIONS_SQL = "map_keys(map_filter(old.annotations, (each, arguments) -> arguments <> new.annotations[each]))"
# Maps each refactoring to the kinds it applies to and SQL that returns one subject per finding in a declaration pair.
# The cases omitted for methods and parameters are detected more reliably from method pairs.
_RULES = {
    "add_{}_annotation": (_KINDS[:-1], _added_entries_sql(_ANNOTATIONS)),
    "remove_{}_annotation": (_KINDS[:-1], _removed_entries_sql(_ANNOTATIONS)),
    "modify_{}_annotation": (_KINDS, _MODIFIED_ANNOTATIONS_SQL),
    "add_{}_modifier": (_KINDS[1:], _added_entries_sql(_MODIFIERS)),
    "remove_{}_modifier": (_KINDS[1:], _removed_entries_sql(_MODIFIERS)),
    "change_{}_type": (("attribute", "variable"), _added_entries_sql("array({}.type)")),
    "change_{}_access_modifier": (
        ("attribute",),
        _added_entries_sql("array({}.access)"),
    ),
}


def detect_declaration_changes(
    revisions: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Return one row per finding with its ``file_no``, ``refactoring_type``, declared ``name`` and ``subject``.

    The subject is the annotation, modifier, new type or new name. Declarations with the same kind and name are paired
    in source order, and only if the file has the same number of them before and after the commit. An attribute is
    *encapsulated* if it becomes private and an accessor for it is added to the file. It is *moved and renamed* if it is
    removed from one file, a differently named attribute with the same type and initial value is added to another, and
    no other added or removed attribute in the commit has that type and value.

    Pass ``spans`` to reuse a precomputed result of :func:`syntax.extract_revision_spans` for the revisions.
    """
    texts = syntax.unpivot_revision_texts(revisions).select(
        *CHANGE_KEY, "is_new", "code_id"
    )
    declaration_arrays = lookup_join(
        texts,
        _extract_declarations(
            syntax.extract_revision_spans(revisions) if spans is None else spans
        ),
        ["code_id"],
    )
    declarations = repartition_by_size(
        declaration_arrays.drop("code_id"), CHANGE_KEY, "size(found)"
    ).selectExpr(*CHANGE_KEY, "is_new", "posexplode(found) AS (position, each)")
    entry_sql = "struct(position, struct(each.prefix, each.type, each.value) AS one)"
    side_aggs = (
        f"sort_array(collect_list(IF({predicate}, {entry_sql}, NULL))).one AS {side}s"
        for side, predicate in SIDE_PREDICATES.items()
    )
    by_name = declarations.groupBy(*CHANGE_KEY, "each.kind", "each.name").agg(
        *map(F.expr, side_aggs)
    )
    by_name = by_name.withColumns(
        {
            f"{side}s": F.expr(f"IF(size({side}s) > 0, {side}s, NULL)")
            for side in SIDE_PREDICATES
        }
    )
    changed = materialize(by_name.where("olds IS DISTINCT FROM news"))

    edited = changed.where(
        "size(olds) = size(news) AND sort_array(olds) <> sort_array(news)"
    )
    pairs = edited.selectExpr("*", "inline(arrays_zip(olds, news)) AS (old, new)")
    pairs = pairs.select(
        *CHANGE_KEY,
        "kind",
        "name",
        *(_parse_declaration(F.col(side)).alias(side) for side in SIDE_PREDICATES),
    )
    finding_exprs = (
        f"transform(IF(kind IN ({', '.join(map(repr, kinds))}), {subjects_sql}, array()), "
        f"subject -> struct(replace('{label}', '{{}}', kind) AS refactoring_type, name, subject))"
        for label, (kinds, subjects_sql) in _RULES.items()
    )
    rule_findings = pairs.selectExpr(
        *CHANGE_KEY, f"inline(concat({', '.join(finding_exprs)}))"
    )
    return union_all(
        [
            rule_findings,
            _detect_encapsulations(changed, pairs),
            _detect_move_and_renames(changed),
        ]
    )


def _extract_declarations(spans: DataFrame) -> DataFrame:
    """Return one row per ``code_id`` with its declarations in the ``found`` array, in source order."""
    tagged_code = F.expr(
        f"'; ' || array_join(transform(tokens, (token, i) -> {_TAGGED_TOKEN_SQL}), ' ') || ' '"
    )
    tagged_df = compute_once(
        compute_once(spans, "attributes", F.flatten("types.declared")),
        "code",
        tagged_code,
    )
    captures = (
        F.regexp_extract_all("code", F.lit(_DECLARATION), group).alias(name)
        for name, group in _CAPTURE_GROUPS.items()
    )
    return tagged_df.select("code_id", F.arrays_zip(*captures).alias("found"))


def _parse_declaration(declaration: Column) -> Column:
    def extract_without_spaces(text: Column, pattern: str, group: int = 0) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(pattern), group),
            lambda x: F.replace(x, F.lit(" ")),
        )

    prefix = declaration["prefix"]
    names, arguments = (
        extract_without_spaces(prefix, _ANNOTATION, group) for group in (1, 2)
    )
    keywords = F.regexp_replace(prefix, _ANNOTATION, "")

    def to_annotation_entry(name: Column) -> Column:
        return F.struct(
            name, F.filter(arguments, lambda _, index: names[index] == name)
        )

    return F.struct(
        F.map_from_entries(
            F.transform(F.array_distinct(names), to_annotation_entry)
        ).alias("annotations"),
        extract_without_spaces(keywords, OTHER_MODIFIERS).alias("modifiers"),
        F.regexp_extract(keywords, ACCESS_MODIFIERS, 0).alias("access"),
        F.replace(declaration["type"], F.lit(" ")).alias("type"),
    )


def _detect_encapsulations(changed: DataFrame, pairs: DataFrame) -> DataFrame:
    made_private = pairs.where(
        "kind = 'attribute' AND old.access <> 'private' AND new.access = 'private'"
    )
    accessed_attribute_sql = (
        "lower(regexp_extract(name, '^(?:get|set|is)(.+)', 1)) AS attribute"
    )
    added_accessors = changed.where("kind = 'method' AND olds IS NULL").groupBy(
        *CHANGE_KEY, F.expr(accessed_attribute_sql)
    )
    return (
        made_private.withColumn("attribute", F.lower("name"))
        .join(
            added_accessors.agg(F.min("name").alias("subject")),
            [*CHANGE_KEY, "attribute"],
        )
        .selectExpr(
            *CHANGE_KEY,
            "'encapsulate_attribute' AS refactoring_type",
            "name",
            "subject",
        )
    )


def _detect_move_and_renames(changed: DataFrame) -> DataFrame:
    unmatched_attributes = changed.where(
        "kind = 'attribute' AND (olds IS NULL OR news IS NULL)"
    )
    side_aggs = (
        F.expr(f"min(nvl2({side}s, struct(file_no, name), NULL)) AS {side}")
        for side in SIDE_PREDICATES
    )
    return (
        unmatched_attributes.selectExpr("*", "inline(coalesce(olds, news))")
        .where("value <> ''")
        .groupBy(*COMMIT_KEY, "type", "value")
        .agg(F.expr("count(*) AS n"), *side_aggs)
        .where("n = 2 AND old.file_no <> new.file_no AND old.name <> new.name")
        .selectExpr(
            *COMMIT_KEY,
            "old.*",
            "'move_and_rename_attribute' AS refactoring_type",
            "new.name AS subject",
        )
    )
