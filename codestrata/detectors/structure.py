"""Detect structural refactorings: renamed, moved or extracted types, and members moved between types.

Detection builds on :func:`~codestrata.operators.type_pairs.type_pairs`. A member counts as *moved* only if its new type
is not the one matched to its old type, so the members of a moved class are not reported individually.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, lookup_by_nearest_scope, union_all
from codestrata.functions import paths
from codestrata.operators.matching import SIDE_PREDICATES
from codestrata.operators.method_pairs import SAME_NAME_SQL
from codestrata.runtime import materialize
from codestrata.schemas import COMMIT_KEY

_FIELD_KEY = [*COMMIT_KEY, "name", "type"]
_DIRECTION_SQL = """CASE
    WHEN arrays_overlap(source.supertypes, target.names) THEN 'pull_up'
    WHEN arrays_overlap(target.supertypes, source.names) THEN 'push_down'
    ELSE 'move' END"""
_MEMBER_LABEL_SQL = """CASE
    WHEN is_at_home THEN 'rename_method'
    WHEN keeps_name THEN direction || '_' || kind
    ELSE 'move_and_rename_method' END"""
_NEW_TYPE_LABEL_SQL = "decode(direction, 'pull_up', 'extract_superclass', 'push_down', 'extract_subclass', 'extract_class')"
_TYPE_LABEL_SQL = "IF(is_moved, IF(is_renamed, 'move_and_rename_class', 'move_class'), 'rename_class')"


def detect_structure_changes(types: DataFrame, methods: DataFrame) -> DataFrame:
    """Return one row per refactoring in the ``types`` and ``methods`` pairs, with its old and new files and names.

    Members are named ``Type.member``. A type is *extracted* if it is new and receives members from a retained type, or
    is a new interface of a retained type that declares one of its methods. A source folder move is reported once per
    commit and destination, against its first file.
    """
    members = _with_source_and_target_types(
        union_all([_detect_moved_methods(methods), _detect_moved_attributes(types)]),
        types,
    )
    members = materialize(members.where("NOT (is_at_home AND keeps_name)"))
    file_cols = ("old.file_no", "new.file_no")
    name_exprs = (
        f"{role}.type_name || '.' || {side}_name"
        for side, role in zip(SIDE_PREDICATES, ("source", "target"))
    )
    extracted_members = members.where(
        "source.partner IS NOT NULL AND target.partner IS NULL"
    )
    return union_all(
        [
            _select_findings(members, _MEMBER_LABEL_SQL, *file_cols, *name_exprs),
            _select_findings(
                extracted_members,
                _NEW_TYPE_LABEL_SQL,
                *file_cols,
                "source.type_name",
                "target.type_name",
            ).distinct(),
            _detect_extracted_interfaces(types),
            _detect_type_moves_and_renames(
                types.where("old IS NOT NULL AND new IS NOT NULL")
            ),
        ]
    )


def _select_findings(df: DataFrame, *exprs: str) -> DataFrame:
    output_cols = (
        "refactoring_type",
        "old_file_no",
        "new_file_no",
        "old_name",
        "new_name",
    )
    return df.selectExpr(*COMMIT_KEY, *exprs).toDF(*COMMIT_KEY, *output_cols)


def _detect_type_moves_and_renames(matched_types: DataFrame) -> DataFrame:
    """Detect type renames and moves: a package change for top-level types, an enclosing type change for nested ones."""
    packages, roots = (
        [path_func(f"{side}.path") for side in SIDE_PREDICATES]
        for path_func in (paths.folder_below_root, paths.source_root)
    )
    outer_types = matched_types.selectExpr(
        *COMMIT_KEY, "old.id AS outer", "new.id AS outer_after"
    )
    is_top_level = F.expr("old.outer_no IS NULL AND new.outer_no IS NULL")
    is_unchanged = is_top_level & F.expr(
        "old.path <=> new.path AND old.type_name <=> new.type_name"
    )
    candidates = matched_types.where(~is_unchanged).selectExpr(
        "*", "(old.id.file_no, old.outer_no AS type_no) AS outer"
    )
    with_outer = lookup_join(candidates, outer_types, [*COMMIT_KEY, "outer"], "left")
    package_changed = F.ltrim(packages[0], F.lit("/")) != F.ltrim(
        packages[1], F.lit("/")
    )
    outer_changed = F.expr(
        "(outer_after.file_no = new.id.file_no AND outer_after.type_no = new.outer_no) IS NOT TRUE"
    )
    classified = with_outer.withColumns(
        {
            "is_moved": F.when(
                is_top_level, package_changed.eqNullSafe(True)
            ).otherwise(outer_changed),
            "is_renamed": F.expr("old.type_name <> new.type_name"),
        }
    )
    folder_moves = (
        classified.where(is_top_level & ~F.col("is_moved") & (roots[0] != roots[1]))
        .groupBy(
            *COMMIT_KEY,
            *(root.alias(f"{side}_root") for side, root in zip(SIDE_PREDICATES, roots)),
        )
        .agg(F.expr("min((old.id.file_no AS old, new.id.file_no AS new)) AS files"))
    )
    type_cols = (
        f"{side}.{field}"
        for field in ("id.file_no", "type_name")
        for side in SIDE_PREDICATES
    )
    return _select_findings(
        classified.where("is_moved OR is_renamed"), _TYPE_LABEL_SQL, *type_cols
    ).union(
        _select_findings(
            folder_moves,
            "'move_source_folder'",
            "files.old",
            "files.new",
            "old_root",
            "new_root",
        )
    )


def _detect_moved_methods(methods: DataFrame) -> DataFrame:
    type_id_exprs = (
        f"({side}.file_no, {side}.type_no) AS {side}" for side in SIDE_PREDICATES
    )
    name_exprs = (f"{side}.name AS {side}_name" for side in SIDE_PREDICATES)
    changed = methods.where(
        " OR ".join(
            f"old.{field} <> new.{field}" for field in ("file_no", "type_name", "name")
        )
    )
    return changed.selectExpr(
        *COMMIT_KEY,
        *type_id_exprs,
        *name_exprs,
        f"{SAME_NAME_SQL} AS keeps_name",
        "'method' AS kind",
    )


def _detect_moved_attributes(types: DataFrame) -> DataFrame:
    """Detect attributes removed from one type and added to another with the same name and declared type.

    Either the types are subtype and supertype, or the added attribute is the only match in the commit with that initial
    value. The same attribute may be pulled up from, or pushed down to, several subtypes.
    """

    def get_unmatched_attributes(side: str, other_side: str) -> DataFrame:
        unmatched_sql = f"filter({side}.fields, field -> array_contains({other_side}.attributes, field.name) IS NOT TRUE)"
        attributes = types.selectExpr(
            *COMMIT_KEY,
            f"{side}.id AS {side}",
            *_type_hierarchy_exprs(side),
            f"inline({unmatched_sql})",
        )
        return attributes.withColumn("by_value", F.expr("array('= ' || value)"))

    removed = get_unmatched_attributes("old", "new")
    added = get_unmatched_attributes("new", "old")
    supertype_scopes = _type_scopes(F.col("supertypes"))
    own_scopes = _type_scopes(F.col("names"))
    pulled_up_or_moved = lookup_by_nearest_scope(
        removed.withColumn("scopes", F.concat(supertype_scopes, "by_value")),
        added.withColumn("scopes", F.concat(own_scopes, "by_value")),
        _FIELD_KEY,
        "new",
    )
    pushed_down = lookup_by_nearest_scope(
        added.withColumn("scopes", supertype_scopes),
        removed.withColumn("scopes", own_scopes),
        _FIELD_KEY,
        "old",
    )
    moves = union_all(
        df.select(*COMMIT_KEY, *SIDE_PREDICATES, "name")
        for df in (pulled_up_or_moved, pushed_down)
    ).distinct()
    name_exprs = (f"name AS {side}_name" for side in SIDE_PREDICATES)
    return moves.selectExpr(
        *COMMIT_KEY,
        *SIDE_PREDICATES,
        *name_exprs,
        "true AS keeps_name",
        "'attribute' AS kind",
    )


def _with_source_and_target_types(members: DataFrame, types: DataFrame) -> DataFrame:
    """Add each member's ``source`` and ``target`` type, and the ``direction`` of the move in the type hierarchy.

    An attribute name alone is not enough to link a deleted type to a new one, so such attributes are dropped.
    """
    for side, other_side, role in (("old", "new", "source"), ("new", "old", "target")):
        struct_sql = f"struct({side}.type_name, {other_side}.id AS partner, {', '.join(_type_hierarchy_exprs(side))}) AS {role}"
        type_lookup = types.where(f"{side} IS NOT NULL").selectExpr(
            *COMMIT_KEY, f"{side}.id AS {side}", struct_sql
        )
        members = lookup_join(members, type_lookup, [*COMMIT_KEY, side])
    valid_members = members.where(
        "kind = 'method' OR source.partner IS NOT NULL OR target.partner IS NOT NULL"
    )
    return valid_members.selectExpr(
        "*", "source.partner <=> new AS is_at_home", f"{_DIRECTION_SQL} AS direction"
    )


def _detect_extracted_interfaces(types: DataFrame) -> DataFrame:
    added_supertypes = types.where("old IS NOT NULL").selectExpr(
        *(
            *COMMIT_KEY,
            "old.id.file_no",
            "old.type_name",
            "old.method_names",
            "new.path",
        ),
        "explode(array_except(new.supertypes, old.supertypes)) AS name",
    )
    new_interfaces = types.where(
        "old IS NULL AND new.interface_methods IS NOT NULL"
    ).selectExpr(
        *COMMIT_KEY,
        "new.type_name AS name",
        "new.path",
        "(new.id.file_no, new.interface_methods AS methods) AS interface",
    )
    scoped_dfs = (
        df.withColumn("scopes", _type_scopes(F.array("name")))
        for df in (added_supertypes, new_interfaces)
    )
    resolved = lookup_by_nearest_scope(*scoped_dfs, [*COMMIT_KEY, "name"], "interface")
    extracted = resolved.where("arrays_overlap(method_names, interface.methods)")
    return _select_findings(
        extracted,
        "'extract_interface'",
        "file_no",
        "interface.file_no",
        "type_name",
        "name",
    )


def _type_hierarchy_exprs(side: str) -> list[str]:
    """Return SQL for a type pair's ``path`` on one side, and its ``names`` and ``supertypes`` across both sides."""
    return [
        f"{side}.path",
        "array_distinct(array_compact(array(old.type_name, new.type_name))) AS names",
        "array_distinct(flatten(array_compact(array(old.supertypes, new.supertypes)))) AS supertypes",
    ]


def _type_scopes(names: Column) -> Column:
    """Return the scopes for resolving type names: first the folder of ``path``, then the whole commit."""
    return F.concat(
        F.transform(names, lambda name: F.concat_ws("/", paths.folder("path"), name)),
        names,
    )
