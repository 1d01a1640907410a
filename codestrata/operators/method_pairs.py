"""Track Java methods across a commit, using the full text of the changed files."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, lookup_join, union_all
from codestrata.functions import java, paths
from codestrata.operators import declarations, matching, syntax
from codestrata.operators.blocks import between
from codestrata.operators.matching import SIDE_PREDICATES
from codestrata.runtime import materialize
from codestrata.schemas import CHANGE_KEY, COMMIT_KEY

PAIR_KEY = [*COMMIT_KEY, "old_file_no", "old_method_no"]
MOVED_METHOD_SIMILARITY = matching.Similarity(matching.JACCARD_SQL, 0.5, strictly=True)

_SAME_CONTAINER_SQL = "(old.file_no = new.file_no AND (old.type_name = new.type_name OR old.in_main_type AND new.in_main_type))"
SAME_NAME_SQL = "(old.name = new.name OR old.is_constructor AND new.is_constructor)"
_REFACTORING_TYPE_SQL = f"""CASE
    WHEN {_SAME_CONTAINER_SQL} THEN IF({SAME_NAME_SQL}, NULL, 'rename_method')
    WHEN NOT {SAME_NAME_SQL} THEN 'move_and_rename_method'
    WHEN array_contains(old.supertypes, new.type_name) THEN 'pull_up_method'
    WHEN array_contains(new.supertypes, old.type_name) THEN 'push_down_method'
    ELSE 'move_method' END"""

# With a revision's methods sorted by name, checks that this method and the next are the only two with that name, one
# from each side. No method of another type or renamed constructor competes for either.
_UNAMBIGUOUS_MATCH_SQL = """NOT each.is_new AND get(methods, i + 1).is_new IS TRUE
    AND methods[i + 1].method.name = each.method.name
    AND get(methods, i - 1).method.name IS DISTINCT FROM each.method.name
    AND get(methods, i + 2).method.name IS DISTINCT FROM each.method.name
    AND methods[i + 1].method.type_name <=> each.method.type_name
    AND methods[i + 1].method.in_main_type <=> each.method.in_main_type"""
_SIMILARITY_SQL = "coalesce(try_divide(size(array_intersect({0}, {1})), size(array_union({0}, {1}))), 0) AS similarity"

# Tokens never contain a line feed, so it is a safe delimiter for token sequences.
_BODY_SQL = rf"array_join({between('tokens', 'method.open', 'method.close')}, '\n')"
_STATEMENTS_SQL = rf"""array_distinct(filter(
    split({_BODY_SQL}, r'(?dm)\n?^[;{{}}]$\n?'), statement -> statement RLIKE r'(?dm)^{java.WORD_CHARACTER}'))"""
_PREVIOUS_MEMBER_END_SQL = """greatest(types[method.type_no - 1].open,
    IF(get(members, i - 1).close < method.name_at, members[i - 1].close, NULL))"""
_METHOD_DETAILS_SQL = f"""struct(
    method.method_no, method.type_no, tokens[method.name_at] AS name,
    {between("tokens", _PREVIOUS_MEMBER_END_SQL, "method.name_at")} AS before_name,
    {between("tokens", "method.name_at + 1", "method.open")} AS after_name,
    xxhash64({_BODY_SQL}) AS body_hash,
    {_STATEMENTS_SQL} AS statements,
    array_distinct(filter(
        {between("tokens", "method.open", "method.close")}, (token, j) -> marks[method.open + 1 + j] = 'D'
    )) AS variables)"""
_FIELD_TYPE_PREFIX_PATTERN = r"(?dm)^(?:[;{})]|public|protected|private|static|final|transient|volatile|@\n.++)$\n?"
# The last identifier in "throws E;" or "= a > b;" is also marked as declared, but is not preceded by a type.
_FIELD_TYPE_PATTERN = rf"\A(?!{java.keyword_pattern('throws', 'default', 'instanceof')}){java.WORD_CHARACTER}"


class MethodPairs:
    """Matches the methods declared directly in a type's body before a commit to those after it.

    A method's *container* is its file and type, and its *statements* are the distinct token sequences delimited by
    braces and semicolons. Methods are matched first by container, name and parameters, then by container and name, and
    finally by sharing more than half of their statements. Each stage matches the most similar pairs first. When a type
    named after its file is renamed along with it, its container and constructor names are treated as unchanged.

    ``spans`` is the output of :func:`syntax.extract_revision_spans` for the revisions, if already computed.
    """

    def __init__(self, revisions: DataFrame, spans: DataFrame | None = None):
        self._revisions = revisions
        self._spans = (
            syntax.extract_revision_spans(revisions) if spans is None else spans
        )

    def matches(self) -> DataFrame:
        """Return each pair with both names, its ``similarity``, and the ``refactoring_type`` of a rename or move."""
        id_cols = (
            f"{side}.{field} AS {side}_{field}"
            for side in SIDE_PREDICATES
            for field in ("file_no", "method_no")
        )
        name_cols = (f"{side}.name AS {side}_name" for side in SIDE_PREDICATES)
        return self.pairs.selectExpr(
            *COMMIT_KEY,
            *id_cols,
            *name_cols,
            "similarity",
            f"{_REFACTORING_TYPE_SQL} AS refactoring_type",
        )

    @cached_property
    def edited(self) -> DataFrame:
        """The pairs whose header, body or type attributes changed, with those details in ``old`` and ``new``.

        Most methods in a changed file are unmodified, so code is fetched only for the rest.
        """
        paired_methods = self._fetched.where("pair IS NOT NULL").selectExpr(
            *COMMIT_KEY,
            "pair.*",
            "is_new",
            "struct(method.*, file_no, attributes, fields) AS method",
        )
        old, new = (
            paired_methods.where(predicate).selectExpr(*PAIR_KEY, f"method AS {side}")
            for side, predicate in SIDE_PREDICATES.items()
        )
        return materialize(old.join(new, PAIR_KEY))

    @cached_property
    def unpaired(self) -> DataFrame:
        """The methods that exist on one side only, with their code."""
        return self._fetched.where("pair IS NULL").select(
            *CHANGE_KEY, "is_new", "code_id", "type_name", "method.*"
        )

    def types(self) -> DataFrame:
        """Return one row per revision, side and ``type``, with its ``method_names`` and hashed ``statements``."""
        exploded_types = self._outlines.selectExpr(
            "code_id", "methods", "explode(types) AS type"
        )
        type_methods = compute_once(
            exploded_types,
            "own",
            F.expr("filter(methods, method -> method.type_no = type.type_no)"),
        )
        hashed_statements_sql = "transform(flatten(own.statements), statement -> xxhash64(statement)) AS statements"
        type_details = type_methods.selectExpr(
            "code_id", "type", "own.name AS method_names", hashed_statements_sql
        )
        texts = syntax.unpivot_revision_texts(self._revisions).withColumn(
            "stem", _stem("path")
        )
        return lookup_join(
            texts.select(*CHANGE_KEY, "is_new", "path", "stem", "code_id"),
            type_details,
            ["code_id"],
        )

    @cached_property
    def _fetched(self) -> DataFrame:
        """The code of each ``method`` that is unmatched or in an edited ``pair``. The outlines are shuffled only once."""
        edited_methods = self.pairs.where("old.digest <> new.digest").selectExpr(
            *COMMIT_KEY,
            "struct(old.file_no AS old_file_no, old.method_no AS old_method_no) AS pair",
            "stack(2, false, old, true, new) AS (is_new, method)",
        )
        unmatched_methods = matching.unpaired(
            self._undecided, self._chosen, COMMIT_KEY
        ).select(*COMMIT_KEY, "is_new", "method")
        methods_to_fetch = (
            union_all([edited_methods, unmatched_methods])
            .groupBy(*COMMIT_KEY, "method.file_no", "is_new", "method.code_id")
            .agg(
                F.expr(
                    "collect_list(struct(method.method_no, method.type_no, pair)) AS wanted"
                )
            )
        )
        details_sql = """struct(
            each.pair, methods[int(array_position(methods.method_no, each.method_no)) - 1] AS method,
            types[each.type_no - 1].type_name AS type_name,
            types[each.type_no - 1].attributes AS attributes,
            types[each.type_no - 1].fields AS fields)"""
        inline_details_sql = f"inline(transform(wanted, each -> {details_sql}))"
        joined = lookup_join(methods_to_fetch, self._outlines, ["code_id"])
        return materialize(
            joined.selectExpr(*CHANGE_KEY, "is_new", "code_id", inline_details_sql)
        )

    @cached_property
    def _outlines(self) -> DataFrame:
        """One row per distinct source text, with its ``types`` and the details of their ``methods``."""
        members = compute_once(
            self._spans,
            "members",
            F.expr("filter(methods, method -> method.type_no IS NOT NULL)"),
        )
        methods = F.expr(
            f"transform(members, (method, i) -> {_METHOD_DETAILS_SQL}) AS methods"
        )
        return materialize(
            members.select(
                "code_id",
                methods,
                F.transform("types", _build_type_struct).alias("types"),
            )
        )

    @cached_property
    def _namesakes(self) -> DataFrame:
        """One row per revision, with unambiguous name matches in ``certain`` and all other methods in ``undecided``.

        Each text's methods are joined to the revision as a single array, with their code replaced by hashes, and are
        matched within that row.
        """
        hashed_methods_sql = """transform(methods, each -> struct(
            each.method_no AS method_no, each.type_no AS type_no, each.name AS name,
            xxhash64(slice(each.after_name, 1, int(array_position(each.after_name, ')')))) AS parameters_hash,
            xxhash64(
                each.before_name, '', each.after_name, each.body_hash, types[each.type_no - 1].attributes) AS digest,
            transform(each.statements, statement -> xxhash64(statement)) AS elements))"""
        summary_sql = f"struct({hashed_methods_sql} AS methods, types.type_name AS type_names, types.supertypes AS supertypes)"
        summaries = self._outlines.selectExpr("code_id", summary_sql)
        revisions = self._revisions.select(
            *CHANGE_KEY,
            *(
                syntax.code_id(text_col).alias(f"{side}_id")
                for side, text_col in zip(
                    SIDE_PREDICATES, ("text_before", "text_after")
                )
            ),
            *(_stem(f"{side}_path").alias(f"{side}_stem") for side in SIDE_PREDICATES),
        )
        for side in SIDE_PREDICATES:
            revisions = lookup_join(
                revisions, summaries.toDF(f"{side}_id", side), [f"{side}_id"], "left"
            )
        name_order_sql = "sort_array(transform(methods, (each, i) -> struct(each.method.name AS name, i AS i)))"
        similarity_sql = _SIMILARITY_SQL.format(
            "each.elements", "methods[i + 1].elements"
        )
        pair_sql = f"struct({similarity_sql}, each.method AS old, methods[i + 1].method AS new)"
        return materialize(
            compute_once(
                revisions,
                "methods",
                F.concat(*map(_extract_side_methods, SIDE_PREDICATES)),
            )
            .transform(
                compute_once,
                "methods",
                F.expr(f"transform({name_order_sql}, each -> methods[each.i])"),
            )
            .transform(
                compute_once,
                "leads",
                F.expr(f"transform(methods, (each, i) -> {_UNAMBIGUOUS_MATCH_SQL})"),
            )
            .selectExpr(
                *CHANGE_KEY,
                f"array_compact(transform(methods, (each, i) -> IF(leads[i], {pair_sql}, NULL))) AS certain",
                "filter(methods, (each, i) -> NOT leads[i] AND get(leads, i - 1) IS NOT TRUE) AS undecided",
            )
        )

    @cached_property
    def _undecided(self) -> DataFrame:
        """One row per ``method`` that cannot be matched by name alone."""
        methods = self._namesakes.selectExpr(*CHANGE_KEY, "inline(undecided)")
        return materialize(
            methods.selectExpr("*", "struct(file_no, method.method_no) AS id")
        )

    @cached_property
    def _chosen(self) -> DataFrame:
        """The matches among the undecided methods, as ``old`` and ``new`` ids with their ``similarity``."""
        name_matches = materialize(_pair_by_name(self._undecided))
        similarity_matches = matching.pair_by_similarity(
            matching.unpaired(self._undecided, name_matches, COMMIT_KEY),
            COMMIT_KEY,
            MOVED_METHOD_SIMILARITY,
        )
        return materialize(union_all([name_matches, similarity_matches]))

    @cached_property
    def pairs(self) -> DataFrame:
        """All matched pairs, with their ``similarity`` and the locations and names of the ``old`` and ``new`` methods.

        Most methods have exactly one same-name counterpart in their revision. Only the rest need to be joined.
        """
        pairs = self._chosen
        for side, predicate in SIDE_PREDICATES.items():
            side_methods = self._undecided.where(predicate).selectExpr(
                *COMMIT_KEY, f"id AS {side}", "method"
            )
            pairs = (
                pairs.join(side_methods, [*COMMIT_KEY, side])
                .drop(side)
                .withColumnRenamed("method", side)
            )
        return materialize(pairs).unionByName(
            self._namesakes.selectExpr(*COMMIT_KEY, "inline(certain)")
        )


def _extract_side_methods(side: str) -> Column:
    """Return an array of each ``method`` on one side of a revision, with its statement hashes as ``elements``."""
    type_name_sql = f"{side}.type_names[each.type_no - 1]"
    method_sql = f"""struct(
        file_no AS file_no, each.method_no AS method_no, {side}_id AS code_id, each.type_no AS type_no,
        each.name AS name, {type_name_sql} AS type_name, {side}.supertypes[each.type_no - 1] AS supertypes,
        each.parameters_hash AS parameters_hash, each.digest AS digest,
        {type_name_sql} <=> {side}_stem AS in_main_type, each.name = {type_name_sql} AS is_constructor)"""
    item_sql = f"struct({side == 'new'} AS is_new, each.elements AS elements, {method_sql} AS method)"
    return F.expr(f"coalesce(transform({side}.methods, each -> {item_sql}), array())")


def _stem(path_col: str) -> Column:
    return F.regexp_replace(paths.file_name(path_col), r"\.[^.]*\z", "")


def _tokens_between(left_index: Column, right_index: Column) -> Column:
    return F.array_join(
        F.slice(
            "tokens", left_index + 2, F.greatest(right_index - left_index - 1, F.lit(0))
        ),
        "\n",
    )


def _extract_fields(span: Column) -> Column:
    """Return the ``name``, ``type`` and initial ``value`` of each field. The value is empty without an initializer."""
    positions = F.sort_array(span["declared"])
    neighbours = F.arrays_zip(
        F.array_prepend(positions, span["open"]).alias("previous"),
        positions.alias("at"),
        F.slice(F.array_append(positions, span["close"]), 2, F.size(positions)).alias(
            "following"
        ),
    )

    def parse_field(position: Column) -> Column:
        prefix = _tokens_between(position["previous"], position["at"])
        suffix = _tokens_between(position["at"], position["following"])
        return F.struct(
            F.col("tokens")[position["at"]].alias("name"),
            F.element_at(F.split(prefix, _FIELD_TYPE_PREFIX_PATTERN), -1).alias("type"),
            F.regexp_extract(suffix, r"(?dms)\A=\n(.*?)\n;$", 1).alias("value"),
        )

    candidate_fields = F.transform(
        F.slice(neighbours, 1, F.size(positions)), parse_field
    )
    return F.filter(
        candidate_fields, lambda field: field["type"].rlike(_FIELD_TYPE_PATTERN)
    )


def _build_type_struct(span: Column) -> Column:
    def get_token(index: Column) -> Column:
        return F.col("tokens")[index]

    header = F.slice("tokens", span["kind_at"] + 3, span["open"] - span["kind_at"] - 2)
    clauses = F.regexp_replace(F.array_join(header, "\n"), r"""(?dm)^["'].*""", '"')
    supertype_names = F.transform(
        declarations.supertypes(clauses), lambda name: F.substring_index(name, ".", -1)
    )
    enclosing_types = F.filter(
        "types",
        lambda other: (other["open"] < span["open"]) & (span["open"] < other["close"]),
    )
    interface_body = F.when(
        get_token(span["kind_at"]) == "interface",
        _tokens_between(span["open"], span["close"]),
    )
    return F.struct(
        span["type_no"].alias("type_no"),
        F.array_max(enclosing_types["type_no"]).alias("outer_no"),
        get_token(span["kind_at"] + 1).alias("type_name"),
        supertype_names.alias("supertypes"),
        F.sort_array(F.array_distinct(F.transform(span["declared"], get_token))).alias(
            "attributes"
        ),
        _extract_fields(span).alias("fields"),
        F.regexp_extract_all(
            interface_body, F.lit(rf"(?dm)(?<!^[.@]\n)^({java.WORD})\n\($")
        ).alias("interface_methods"),
    )


def _pair_by_name(methods: DataFrame) -> DataFrame:
    """Match methods with the same container and name, preferring pairs with identical parameters."""
    # Constructors also get an empty join key, so they still match when their type is renamed.
    join_keys = F.expr(
        "IF(method.is_constructor, array(method.name, ''), array(method.name))"
    )
    keyed_methods = methods.withColumn("key", F.explode(join_keys))
    old, new = (
        keyed_methods.where(predicate).selectExpr(
            *CHANGE_KEY, "key", f"method AS {side}", f"elements AS {side}_elements"
        )
        for side, predicate in SIDE_PREDICATES.items()
    )
    candidates = (
        old.join(new, [*CHANGE_KEY, "key"])
        .where(f"{_SAME_CONTAINER_SQL} AND (key <> '' OR old.name <> new.name)")
        .selectExpr(
            *CHANGE_KEY,
            *(
                f"struct({side}.file_no, {side}.method_no) AS {side}"
                for side in SIDE_PREDICATES
            ),
            "old.parameters_hash <> new.parameters_hash AS has_other_parameters",
            _SIMILARITY_SQL.format("old_elements", "new_elements"),
        )
    )
    pairs = matching.greedy_pairs(
        candidates,
        CHANGE_KEY,
        ["has_other_parameters", "-similarity", *SIDE_PREDICATES],
    )
    return pairs.select(*COMMIT_KEY, *SIDE_PREDICATES, "similarity")
