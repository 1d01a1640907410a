"""Detect refactorings from a commit's file paths and diffs.

Class-level refactorings are derived from file renames. For members and variables, declarations on removed lines are
matched with those on added lines. Only one-to-one matches count, which avoids ambiguous results and lets matching
run as an aggregation rather than a pairwise comparison. A method is reported as renamed, moved, extracted or
inlined only if the entire part of its body visible in the diff also appears on the other side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.detectors.packages import PACKAGE_RULES, package_refactorings
from codestrata.detectors.rules import Rule, apply_rules, feature_names
from codestrata.frames import compute_once, lookup_join, union_all
from codestrata.functions import java, paths
from codestrata.functions.java import (
    ANNOTATION,
    TYPE_ARGUMENTS,
    WORD,
    WORD_END,
    WORD_START,
)
from codestrata.keyfilter import build_bloom_filter_condition
from codestrata.operators.changes import deduplicate_changes, filter_java_changes
from codestrata.runtime import materialize
from codestrata.schemas import CHANGE_KEY, COMMIT_KEY

_ACCESS_MODIFIERS = ("public", "protected", "private")
_OTHER_MODIFIERS = (
    "static",
    "final",
    "abstract",
    "synchronized",
    "volatile",
    "transient",
    "default",
)
_MODIFIER = f"(?:{'|'.join(_ACCESS_MODIFIERS + _OTHER_MODIFIERS)})"
_NOT_A_TYPE = rf"(?:return|new|throw|else|import|package|assert|break|continue|yield|case|do|record){WORD_END}"

# Placeholder for unchanged lines between two changed lines. Safe to use because it is not a Java token.
_GAP_MARKER = "#"

# Matches a declaration at the start of a line.
_DECLARATION = (
    rf"(?m)^\s?((?:{ANNOTATION}\s?|{_MODIFIER}\s)*+)(?:{TYPE_ARGUMENTS}\s?)?"
    rf"(?!{_NOT_A_TYPE})({WORD}(?:\.{WORD})*+(?:{TYPE_ARGUMENTS})?(?:\[\])*+) ({WORD})\s?"
    rf"(?:(\([^()]*+\))\s?(?:throws\s([^{{;]++))?([;{{])|=\s?([^;]++);|;)"
)
_DECLARATION_FIELDS = (
    "prefix",
    "type",
    "name",
    "parameters",
    "thrown",
    "opening",
    "value",
)
_TYPE_HEADER = (
    rf"(?<!\.){java.keyword_pattern('class', 'interface', 'enum')}\s{WORD}[^(]*\{{"
)
_MEMBER = rf"{java.keyword_pattern(*_ACCESS_MODIFIERS)}|{java.METHOD_HEADER}"
_CHANGED_NAME = rf"{_GAP_MARKER}[^={_GAP_MARKER}]*?{WORD_START}({WORD})\s?[=;]"
# Matches a line that may be a declaration without an access modifier.
_FIELD_WITHOUT_ACCESS_MODIFIER = rf"[ \t]*+(?!{'|'.join(_ACCESS_MODIFIERS)}|{_NOT_A_TYPE})[^=;\n]*?[^\s=;] {WORD}\s?[=;]"
_SUPERTYPES = r"(?:class|interface) [^{\n]*? (?:extends|implements) ([^{\n]*+)"
_PARAMETER = rf"((?:{TYPE_ARGUMENTS}|[^\s,(<])++)\s({WORD})\s?[,)]"
_CALL = rf"{WORD_START}({WORD})\s?\("
# The code to search for when checking whether a declaration's value was extracted or inlined.
_NORMALIZED_VALUE_SQL = f"regexp_replace(value, '^return |;? ?{_GAP_MARKER}?$', '')"

_MENTIONS_INTERFACE = "contains(diff, 'interface ') OR contains(diff, ' implements ')"

_HUNK_KEY = [*COMMIT_KEY, "path", "hunk_no"]
_CHANGED_TEMPLATE = "{before.name} in {before.path}"
_MOVED_TEMPLATE = "{before.name} from {before.path} to {after.path}"
_RELOCATED_TEMPLATE = "{old_path} to {new_path}"


def _build_add_remove_rules(
    subject: str, kind: str, array_field: str
) -> tuple[Rule, Rule]:
    """Build rules that count the elements added to and removed from an array field of a matched declaration."""

    def count_exclusive_sql(side: str, other_side: str) -> str:
        return f"IF(kind = '{kind}', size(array_except({side}.{array_field}, {other_side}.{array_field})), 0)"

    return (
        Rule(
            f"Add {subject}", count_exclusive_sql("after", "before"), _CHANGED_TEMPLATE
        ),
        Rule(
            f"Remove {subject}",
            count_exclusive_sql("before", "after"),
            _CHANGED_TEMPLATE,
        ),
    )


def _count_differences_sql(compared_field: str, unchanged_field: str) -> str:
    """Return SQL that counts the positions where ``compared_field`` differs, provided ``unchanged_field`` is equal."""
    count_sql = f"size(filter(zip_with(before.{compared_field}, after.{compared_field}, (a, b) -> a <> b), differs -> differs))"
    return f"IF(before.{unchanged_field} = after.{unchanged_field} AND NOT reordered, {count_sql}, 0)"


_KINDS = ("Method", "Attribute", "Variable")

FILE_RULES = (
    Rule("Rename Class", "same_folder", _RELOCATED_TEMPLATE),
    Rule("Move Class", "same_name AND NOT same_package", _RELOCATED_TEMPLATE),
    Rule(
        "Move And Rename Class",
        "NOT same_folder AND NOT same_name",
        _RELOCATED_TEMPLATE,
    ),
    Rule(
        "Move Source Folder", "same_name AND same_package", "{old_root} to {new_root}"
    ),
)

EDIT_RULES = (
    Rule(
        "Change Return Type",
        "kind = 'Method' AND before.type <> after.type",
        _CHANGED_TEMPLATE,
    ),
    *(
        Rule(
            f"Change {kind} Type",
            f"kind = '{kind}' AND before.type <> after.type",
            _CHANGED_TEMPLATE,
        )
        for kind in _KINDS[1:]
    ),
    *(
        Rule(
            f"Change {kind} Access Modifier",
            f"kind = '{kind}' AND before.access <> after.access",
            _CHANGED_TEMPLATE,
        )
        for kind in _KINDS[:2]
    ),
    *(
        rule
        for kind in _KINDS
        for rule in _build_add_remove_rules(f"{kind} Modifier", kind, "modifiers")
    ),
    *(
        rule
        for kind in _KINDS
        for rule in _build_add_remove_rules(f"{kind} Annotation", kind, "annotations")
    ),
    *_build_add_remove_rules("Thrown Exception Type", "Method", "thrown"),
    Rule(
        "Add Parameter",
        "size(after.parameter_names) - size(before.parameter_names)",
        _CHANGED_TEMPLATE,
    ),
    Rule(
        "Remove Parameter",
        "size(before.parameter_names) - size(after.parameter_names)",
        _CHANGED_TEMPLATE,
    ),
    Rule("Reorder Parameter", "reordered", _CHANGED_TEMPLATE),
    Rule(
        "Rename Parameter",
        _count_differences_sql("parameter_names", "parameter_types"),
        _CHANGED_TEMPLATE,
    ),
    Rule(
        "Change Parameter Type",
        _count_differences_sql("parameter_types", "parameter_names"),
        _CHANGED_TEMPLATE,
    ),
)

RENAME_RULES = tuple(
    Rule(
        f"Rename {kind}",
        f"kind = '{kind}'",
        "{before.name} to {after.name} in {before.path}",
    )
    for kind in _KINDS
)

_IS_PULL_UP = "array_contains(before.supertypes, after.type_name)"
_IS_PUSH_DOWN = "array_contains(after.supertypes, before.type_name)"
_DIRECTIONS = {
    "Pull Up": _IS_PULL_UP,
    "Push Down": _IS_PUSH_DOWN,
    "Move": f"NOT ({_IS_PULL_UP} OR {_IS_PUSH_DOWN})",
}

MOVE_RULES = tuple(
    Rule(f"{verb} {kind}", f"kind = '{kind}' AND {condition}", _MOVED_TEMPLATE)
    for verb, condition in _DIRECTIONS.items()
    for kind in _KINDS[:2]
)

MOVE_AND_RENAME_RULES = (
    Rule("Move And Rename Method", "before.name <> after.name", _MOVED_TEMPLATE),
)

# Members moved into a file created by the same commit.
NEW_TYPE_RULES = tuple(
    Rule(
        f"Extract {kind}",
        f"after.is_new_file AND {condition}",
        "{after.path} from {before.path}",
    )
    for kind, condition in zip(
        ("Superclass", "Subclass", "Class"), _DIRECTIONS.values()
    )
)

# An unmatched declaration whose value appears on the other side of the diff and whose name is referenced on its own side.
EXTRACTION_RULES = tuple(
    Rule(
        f"{verb} {kind}",
        f"kind = '{kind}' AND added = {added} AND replaces_code",
        "{name} in {path}",
    )
    for verb, added in (("Extract", True), ("Inline", False))
    for kind in ("Method", "Variable")
) + (
    Rule(
        "Extract Attribute",
        "kind = 'Attribute' AND added AND replaces_code",
        "{name} in {path}",
    ),
)

# Extracted or inlined methods whose matching code and call site are in another file.
CROSS_FILE_EXTRACTION_RULES = (
    Rule("Extract And Move Method", "added", "{name} from {caller} to {path}"),
    Rule("Move And Inline Method", "NOT added", "{name} from {path} to {caller}"),
)

# An interface that is created and added as a supertype of an existing type in the same commit.
INTERFACE_RULES = (
    Rule(
        "Extract Interface",
        "created IS NOT NULL AND path IS NOT NULL",
        "{created} from {path}",
    ),
)

DETECTED_FEATURES = feature_names(
    *(
        FILE_RULES,
        EDIT_RULES,
        RENAME_RULES,
        MOVE_RULES,
        MOVE_AND_RENAME_RULES,
        NEW_TYPE_RULES,
    ),
    *(EXTRACTION_RULES, CROSS_FILE_EXTRACTION_RULES, INTERFACE_RULES, PACKAGE_RULES),
)


def detect_refactorings(
    changes: DataFrame, commits: DataFrame | None = None
) -> DataFrame:
    """Return the type, detail and path of each refactoring in each commit's Java file changes.

    Duplicate changes count once. Package-level refactorings are detected only if ``commits`` provides each commit's
    ``commit_seq``. ``changes`` is evaluated once, so it may be the result of a join.
    """
    java_changes = changes.where(
        paths.has_java_extension("old_path") | paths.has_java_extension("new_path")
    )
    changes = materialize(
        java_changes.select(*CHANGE_KEY, "old_path", "new_path", "diff")
    )
    type_level_changes = materialize(
        changes.where(f"old_path <> new_path OR {_MENTIONS_INTERFACE}")
    )
    declarations = materialize(_extract_declarations(changes))
    grouped_by_name = materialize(
        _aggregate_before_after(declarations, [*_HUNK_KEY, "kind", "name"])
    )
    edited = grouped_by_name.where("n_before = 1 AND n_after = 1").withColumn(
        "reordered",
        F.expr(
            """before.parameter_names <> after.parameter_names
            AND sort_array(before.parameter_names) = sort_array(after.parameter_names)"""
        ),
    )
    unmatched = grouped_by_name.where("n_before + n_after = 1").selectExpr(
        *COMMIT_KEY, "inline(array(coalesce(before, after)))"
    )
    match_columns = ["kind", "type", "parameter_types", "value"]
    # A renamed method can only be identified by its body, so empty and abstract methods are excluded.
    rename_candidates = unmatched.where("kind <> 'Method' OR value <> ''")
    renamed = _aggregate_before_after(
        rename_candidates, [*_HUNK_KEY, *match_columns]
    ).where("n_before = 1 AND n_after = 1")
    is_cross_file_match = "n_before = 1 AND n_after = 1 AND before.path <> after.path"
    moved = materialize(
        _aggregate_before_after(
            unmatched.where("kind <> 'Variable'"), [*COMMIT_KEY, "name", *match_columns]
        ).where(is_cross_file_match)
    )
    complete_methods = rename_candidates.where(
        f"kind = 'Method' AND NOT endswith(value, '{_GAP_MARKER}')"
    )
    moved_by_body = _aggregate_before_after(
        complete_methods, [*COMMIT_KEY, *match_columns]
    ).where(is_cross_file_match)
    renamed_names = renamed.selectExpr(
        *_HUNK_KEY, "explode(array(before.name, after.name)) AS name"
    )
    extraction_candidates = unmatched.where("replaces_code").join(
        renamed_names, [*_HUNK_KEY, "name"], "left_anti"
    )

    finding_dfs = [
        _detect_file_refactorings(type_level_changes),
        apply_rules(edited, EDIT_RULES, *COMMIT_KEY, "before.path"),
        apply_rules(renamed, RENAME_RULES, *COMMIT_KEY, "before.path"),
        apply_rules(moved, MOVE_RULES, *COMMIT_KEY, "before.path"),
        apply_rules(moved, NEW_TYPE_RULES, *COMMIT_KEY, "before.path").distinct(),
        apply_rules(moved_by_body, MOVE_AND_RENAME_RULES, *COMMIT_KEY, "before.path"),
        apply_rules(extraction_candidates, EXTRACTION_RULES, *COMMIT_KEY, "path"),
        _detect_cross_file_extractions(complete_methods, changes),
        _detect_extracted_interfaces(type_level_changes),
    ]
    if commits is not None:
        finding_dfs.append(package_refactorings(changes, commits))
    return union_all(finding_dfs).selectExpr(
        *COMMIT_KEY,
        "label AS refactoring_type",
        "label || ' ' || explanation AS refactoring_detail",
        "path AS refactoring_path",
    )


def _detect_file_refactorings(changes: DataFrame) -> DataFrame:
    """What renamed files show. A source folder that moved is reported once, however many files it held."""
    class_changes = changes.where(
        paths.is_java_class_file("old_path") & paths.has_java_extension("new_path")
    )
    renames = class_changes.where("old_path <> new_path").withColumns(
        {
            "old_root": paths.source_root("old_path"),
            "new_root": paths.source_root("new_path"),
            "same_name": paths.file_name("old_path") == paths.file_name("new_path"),
            "same_folder": paths.folder("old_path") == paths.folder("new_path"),
            "same_package": paths.folder_below_root("old_path")
            == paths.folder_below_root("new_path"),
        }
    )
    findings = apply_rules(renames, FILE_RULES, *COMMIT_KEY, "old_path")
    return findings.groupBy(*COMMIT_KEY, "label", "explanation").agg(
        F.expr("min(old_path) AS path")
    )


def _detect_cross_file_extractions(methods: DataFrame, changes: DataFrame) -> DataFrame:
    """Detect added methods extracted from another file and removed methods inlined into another file.

    Only commits that contain candidate ``methods`` are parsed again, and only files that call them are joined.
    """
    join_key = [*COMMIT_KEY, "added", "name"]
    unpack_declaration_sql = "inline(array(coalesce(before, after)))"
    for unique_key in ([*COMMIT_KEY, "value"], join_key):
        methods = (
            _aggregate_before_after(methods, unique_key)
            .where("n_before + n_after = 1")
            .selectExpr(*COMMIT_KEY, unpack_declaration_sql)
        )
    candidates = methods.where("NOT replaces_code").selectExpr(
        *join_key, "path", f"{_NORMALIZED_VALUE_SQL} AS content"
    )
    candidates = materialize(candidates.where("length(content) > 1"))
    called_names = F.array_except(
        F.regexp_extract_all("this_side", F.lit(_CALL)), java.method_names("this_side")
    )
    calls = _split_diff_sides(
        changes.where(build_bloom_filter_condition(candidates, COMMIT_KEY))
    ).withColumn("name", F.explode(called_names))
    calls = calls.where(build_bloom_filter_condition(candidates, join_key)).selectExpr(
        *join_key, "path AS caller", "other_side"
    )
    matches = lookup_join(calls, candidates, join_key).where(
        "caller <> path AND contains(other_side, content)"
    )
    return apply_rules(
        matches,
        CROSS_FILE_EXTRACTION_RULES,
        *COMMIT_KEY,
        "IF(added, caller, path) AS path",
    )


def _detect_extracted_interfaces(changes: DataFrame) -> DataFrame:
    """Each new interface that existing types gain as a supertype, reported at the first of their files."""

    def extract_supertypes(sign: str) -> Column:
        clauses = F.regexp_extract_all(
            "diff", F.lit(rf"(?md)^\{sign}[\w \t]*?{_SUPERTYPES}")
        )
        return F.regexp_extract_all(
            F.regexp_replace(F.array_join(clauses, " "), TYPE_ARGUMENTS, ""),
            F.lit(WORD),
            0,
        )

    declared_interfaces = F.regexp_extract_all(
        "diff", F.lit(rf"(?md)^\+(?:public )?interface ({WORD})")
    )
    names = F.when(F.col("old_path").isNull(), declared_interfaces).otherwise(
        F.array_except(extract_supertypes("+"), extract_supertypes("-"))
    )
    candidates = (
        filter_java_changes(changes)
        .where(_MENTIONS_INTERFACE)
        .withColumn("name", F.explode(names))
        .groupBy(*COMMIT_KEY, "name")
        .agg(
            F.expr("min(new_path) FILTER (WHERE old_path IS NULL) AS created"),
            F.expr("min(old_path) AS path"),
        )
    )
    return apply_rules(candidates, INTERFACE_RULES, *COMMIT_KEY, "path")


def _split_diff_sides(changes: DataFrame) -> DataFrame:
    """Return two rows per Java file, for its removed and ``added`` lines, with the normalized code in ``hunks``."""

    def extract_hunk_code(sign: str) -> Column:
        strip_pattern = (
            rf"(?md)^(?:\{sign}(?!\{sign}\{sign})|(?!{_GAP_MARKER})[^\n]*\n?)"
        )
        hunks = F.split(
            F.regexp_replace("diff", r"(?md)^ [^\n]*+", _GAP_MARKER), r"\n(?=@@)"
        )
        return F.transform(
            hunks,
            lambda hunk: java.normalize_code(F.regexp_replace(hunk, strip_pattern, "")),
        )

    files = deduplicate_changes(
        changes,
        "coalesce(old_path, new_path) AS path",
        "old_path IS NULL AS is_new_file",
        "diff",
    )
    java_files = files.where(paths.has_java_extension("path")).withColumns(
        {
            "type_name": F.substring_index(paths.file_name("path"), ".", 1),
            "supertypes": F.regexp_extract_all(
                F.regexp_extract("diff", _SUPERTYPES, 1), F.lit(WORD), 0
            ),
        }
    )
    with_sides = compute_once(
        java_files, "sides", F.array(extract_hunk_code("-"), extract_hunk_code("+"))
    )
    with_sides = compute_once(
        with_sides, "fields", F.array(_fields_per_hunk("-"), _fields_per_hunk("+"))
    )
    return with_sides.selectExpr(
        "* EXCEPT (diff, sides)",
        "stack(2, false, sides[0], sides[1], true, sides[1], sides[0]) AS (added, hunks, others)",
    ).selectExpr(
        "* EXCEPT (others, fields)",
        "fields[int(added)] AS fields",
        "array_join(hunks, ' ') AS this_side",
        "replace(array_join(others, ' '), '\\n', ' ') AS other_side",
    )


def _fields_per_hunk(sign: str) -> Column:
    """Return, for each hunk, the names declared directly in a type body on lines with the given diff ``sign``.

    Brace nesting is tracked through context lines too. A block is treated as a type body if it is opened by a type
    header, or if it directly contains a method or a member with an access modifier.
    """

    def update_state(state: Column, fragment: Column) -> Column:
        current_block = state.blocks[0]
        position = state.at + 1
        # A hunk can close more blocks than it opens, in which case the enclosing block gets a new ID.
        popped_stack = F.when(
            F.size(state.blocks) > 1, F.slice(state.blocks, 2, F.size(state.blocks))
        ).otherwise(F.array(position))
        block_stack = F.when(
            fragment.endswith("{"), F.array_prepend(state.blocks, position)
        ).when(fragment.endswith("}"), popped_stack)
        member_block = F.when(fragment.rlike(_MEMBER), current_block)
        type_blocks = F.array_union(
            state.types,
            F.array(member_block, F.when(fragment.rlike(_TYPE_HEADER), position)),
        )
        name = F.regexp_extract(fragment, _CHANGED_NAME, 1)
        candidates = F.when(
            name != "",
            F.array_append(
                state.found, F.struct(current_block.alias("block"), name.alias("name"))
            ),
        )
        block_stack = block_stack.otherwise(state.blocks)
        candidates = candidates.otherwise(state.found)
        return F.struct(
            position.alias("at"),
            block_stack.alias("blocks"),
            type_blocks.alias("types"),
            candidates.alias("found"),
        )

    def get_field_names(state: Column) -> Column:
        return F.filter(
            state.found,
            lambda candidate: F.array_contains(state.types, candidate.block),
        )["name"]

    def extract_fields(hunk: Column) -> Column:
        side_lines = F.regexp_replace(
            hunk, rf"(?md)^(?![ \{sign}](?!\{sign}\{sign}))[^\n]*+", ""
        )
        code = java.normalize_code(
            F.regexp_replace(side_lines, rf"(?md)^\{sign}", f"{_GAP_MARKER} ")
        )
        fragments = F.regexp_extract_all(code, F.lit("[^{};]*+[{};]"), 0)
        return F.when(
            hunk.rlike(rf"(?md)^\{sign}{_FIELD_WITHOUT_ACCESS_MODIFIER}"),
            F.aggregate(fragments, initial_state, update_state, get_field_names),
        )

    state_schema = "struct<at: int, blocks: array<int>, types: array<int>, found: array<struct<block: int, name: string>>>"
    initial_state = F.expr(
        f"CAST(struct(0, array(0), array(), array()) AS {state_schema})"
    )
    return F.transform(F.split("diff", r"\n(?=@@)"), extract_fields)


def _with_method_bodies(hunks: DataFrame) -> DataFrame:
    """Add the ``signature`` and full ``body`` of each outermost method that starts in the changed ``code``.

    A body that continues into unchanged lines is truncated there and ends with the gap marker.
    """
    fragments = F.regexp_extract_all(
        F.concat("code", F.lit(_GAP_MARKER)),
        F.lit(f"[^{{}};{_GAP_MARKER}]*+[{{}};{_GAP_MARKER}]"),
        0,
    )

    def update_state(state: Column, fragment: Column) -> Column:
        in_method = state.depth > 0
        position = state.at + 1
        opens_block = fragment.endswith("{") & (
            in_method | fragment.rlike(java.METHOD_HEADER)
        )
        depth = (
            state.depth
            + opens_block.cast("int")
            - (in_method & fragment.endswith("}")).cast("int")
        )
        depth = F.when(fragment.endswith(_GAP_MARKER), 0).otherwise(depth)
        bounds = F.when(
            in_method != (depth > 0), F.array_append(state.bounds, position)
        ).otherwise(state.bounds)
        return F.struct(
            position.alias("at"), depth.alias("depth"), bounds.alias("bounds")
        )

    def extract_method(start: Column, index: Column) -> Column:
        header = F.element_at("pieces", start)
        end = F.col("bounds")[2 * index + 1]
        name, parameters = (
            F.regexp_extract(header, java.METHOD_HEADER, group) for group in (1, 2)
        )
        body = F.translate(
            F.array_join(F.slice("pieces", start + 1, end - start), ""), "\n", " "
        )
        return F.struct(
            F.translate(
                F.concat(name, F.lit("("), parameters, F.lit(")")), " \n", ""
            ).alias("signature"),
            F.trim(F.regexp_replace(body, r"\}\z", "")).alias("body"),
        )

    initial_state = F.expr(
        "struct(0 AS at, 0 AS depth, CAST(array() AS array<int>) AS bounds)"
    )
    return (
        compute_once(
            hunks, "pieces", F.when(F.col("code").rlike(java.METHOD_HEADER), fragments)
        )
        .transform(
            compute_once,
            "bounds",
            F.aggregate("pieces", initial_state, update_state).bounds,
        )
        .transform(
            compute_once,
            "bodies",
            F.transform(F.expr("filter(bounds, (at, i) -> i % 2 = 0)"), extract_method),
        )
        .drop("pieces", "bounds")
    )


def _extract_declarations(changes: DataFrame) -> DataFrame:
    """Return one row per parsed declaration on either side of each hunk."""

    def extract_all(column_name: str, pattern: str, group: int = 0) -> Column:
        return F.regexp_extract_all(column_name, F.lit(pattern), group)

    # Rewrite each declaration as its capture groups in one pass, using delimiters that never occur in normalized code.
    replacement = "\r" + "".join(
        f"${group}\t" for group in range(1, len(_DECLARATION_FIELDS) + 1)
    )
    declarations = (
        _split_diff_sides(changes)
        .selectExpr("* EXCEPT (hunks)", "posexplode(hunks) AS (hunk_no, code)")
        .transform(_with_method_bodies)
        .withColumn(
            "found",
            F.explode(
                F.split(F.regexp_replace("code", _DECLARATION, replacement), "\r")
            ),
        )
        .where(F.col("found").contains("\t"))
        .withColumn("parts", F.split("found", "\t"))
        .selectExpr(
            "*",
            *(
                f"parts[{index}] AS {name}"
                for index, name in enumerate(_DECLARATION_FIELDS)
            ),
        )
        .withColumn(
            "access",
            F.regexp_extract("prefix", java.keyword_pattern(*_ACCESS_MODIFIERS), 0),
        )
    )
    is_field = "access <> '' OR array_contains(fields[hunk_no], name)"
    kind_sql = f"CASE WHEN parameters <> '' THEN 'Method' WHEN {is_field} THEN 'Attribute' ELSE 'Variable' END"
    signature_sql = "translate(name || parameters, ' \\n', '')"
    body_sql = (
        f"get(filter(bodies, method -> method.signature = {signature_sql}), 0).body"
    )
    value_sql = f"IF(opening = '{{', {body_sql}, IF(opening = ';', '', translate(value, '\\n', ' ')))"
    is_value_on_other_side = f"length({_NORMALIZED_VALUE_SQL}) > 1 AND contains(other_side, {_NORMALIZED_VALUE_SQL})"
    is_name_referenced = (
        "length(replace(this_side, name)) < length(this_side) - length(name)"
    )
    # Local variables cannot move between files, so they can only match if their name or value is on the other side.
    is_matchable = "kind <> 'Variable' OR contains(other_side, name) OR contains(other_side, value)"
    return (
        compute_once(declarations, "kind", F.expr(kind_sql))
        .transform(compute_once, "value", F.expr(value_sql))
        .where(is_matchable)
        .select(
            *_HUNK_KEY,
            *(
                "added",
                "kind",
                "name",
                "type",
                "value",
                "access",
                "type_name",
                "supertypes",
                "is_new_file",
            ),
            extract_all("prefix", java.keyword_pattern(*_OTHER_MODIFIERS)).alias(
                "modifiers"
            ),
            extract_all("prefix", f"@{WORD}").alias("annotations"),
            extract_all("thrown", r"[^,\s]+").alias("thrown"),
            extract_all("parameters", _PARAMETER, 1).alias("parameter_types"),
            extract_all("parameters", _PARAMETER, 2).alias("parameter_names"),
            F.expr(
                f"{is_value_on_other_side} AND {is_name_referenced} AS replaces_code"
            ),
        )
    )


def _aggregate_before_after(declarations: DataFrame, key: list[str]) -> DataFrame:
    """Count the removed and added declarations per key, keeping one of each as ``before`` and ``after``."""
    struct_sql = f"struct({', '.join(name for name in declarations.columns if name not in COMMIT_KEY)})"
    return declarations.groupBy(*key).agg(
        F.expr("count_if(NOT added) AS n_before"),
        F.expr("count_if(added) AS n_after"),
        F.expr(f"min({struct_sql}) FILTER (WHERE NOT added) AS before"),
        F.expr(f"min({struct_sql}) FILTER (WHERE added) AS after"),
    )
