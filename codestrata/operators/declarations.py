"""Extract type and method declarations from Java files by brace matching.

Files are deduplicated by content, and each distinct source is parsed within a single row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, lookup_join
from codestrata.functions import java, paths
from codestrata.functions.java import WORD, keyword_pattern
from codestrata.operators import syntax
from codestrata.operators.blocks import with_blocks
from codestrata.runtime import repartition_by_size
from codestrata.schemas import CHANGE_KEY, FILE_KEY

_TYPE_KIND_PATTERN = keyword_pattern("class", "interface", "enum")
_TYPE_HEADER_PATTERN = rf"(?=[cie])(?<!\.)(?<!\.\s)({_TYPE_KIND_PATTERN})\s({WORD})((?:(?!{_TYPE_KIND_PATTERN})[^{{}};])*+)\{{"
_SUPERTYPE_PATTERN = rf"(?:{keyword_pattern('extends', 'implements')}|,)\s*+({WORD}(?:\s*+\.\s*+{WORD})*+)"

# Matches that may span braces are marked before splitting, using whitespace characters absent from normalised code.
_MARKER_PATTERNS = {
    "\t": java.METHOD_HEADER.removesuffix(r"\{") + r"(?=\{)",
    "\r": rf"{keyword_pattern('catch')}\s?\([^()]*+\)\s?(?=\{{\s?\}})",
    "\f": rf"{keyword_pattern('public')}(?=[^({{=;]*+[=;])",
}


def with_code_fragments(
    codes: DataFrame, code: Column, type_header_pattern: str = _TYPE_HEADER_PATTERN
) -> DataFrame:
    """Split ``code`` after every brace and semicolon into the array ``texts``, and apply :func:`with_blocks`.

    ``opens_type`` flags each fragment that opens a type declaration, and ``types`` lists the corresponding blocks.
    """
    fragments = compute_once(
        codes, "texts", F.regexp_extract_all(code, F.lit(r"[^{};]*+[{};]|[^{};]++"), 0)
    )
    opens_type = F.transform(
        "texts", lambda text: text.endswith("{") & text.rlike(type_header_pattern)
    )
    blocks_df = compute_once(with_blocks(fragments, "texts"), "opens_type", opens_type)
    return compute_once(
        blocks_df, "types", F.expr("filter(blocks, block -> opens_type[block.open])")
    )


def types(files: DataFrame) -> DataFrame:
    """Return each class, interface and enum in the ``.java`` files, numbered in source order, with its file's ``imports``.

    Only methods and public fields declared directly in the type's body are counted.
    """
    return _map_distinct_sources(files, _extract_types)


def methods(files: DataFrame) -> DataFrame:
    """Return each method or constructor with a body, numbered in source order, with its innermost enclosing type.

    A method's metrics include those of any methods nested in it.
    """
    return _map_distinct_sources(files, _extract_methods)


def method_changes(revisions: DataFrame) -> DataFrame:
    """Return the methods added, removed, or changed in length or complexity by each revision of a ``.java`` file.

    Methods are keyed by type, name and parameter count; metrics are summed over overloads with the same key. Renaming
    a method or its type counts as a removal and an addition. Duplicate revisions count once.
    """
    unpivot_sql = "stack(2, false, old_path, text_before, true, new_path, text_after) AS (is_after, path, content)"
    file_versions = revisions.selectExpr(
        *CHANGE_KEY, "coalesce(new_path, old_path) AS file", unpivot_sql
    )
    method_metrics = _map_distinct_sources(
        file_versions, _extract_methods, [*CHANGE_KEY, "file", "is_after"]
    )
    method_key = [*CHANGE_KEY, "file", "type_name", "method_name", "n_parameters"]
    metric_aggs = (
        F.expr(f"sum({metric}) FILTER (WHERE is_after = {is_after}) AS {metric}_{side}")
        for metric in ("nloc", "ccn")
        for side, is_after in (("before", False), ("after", True))
    )
    status_sql = "CASE WHEN nloc_before IS NULL THEN 'added' WHEN nloc_after IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        repartition_by_size(method_metrics, CHANGE_KEY)
        .distinct()
        .groupBy(*method_key)
        .agg(*metric_aggs)
        .where("NOT (nloc_before <=> nloc_after AND ccn_before <=> ccn_after)")
        .withColumns(
            {"file": paths.forward_slashes("file"), "status": F.expr(status_sql)}
        )
        .withColumnRenamed("file", "path")
    )


def supertypes(clauses: Column) -> Column:
    """Extract the simple or qualified names a type extends or implements from the code between its name and body."""
    names = F.regexp_extract_all(_strip_generics(clauses), F.lit(_SUPERTYPE_PATTERN))
    return F.transform(names, lambda name: F.regexp_replace(name, r"\s", ""))


def _map_distinct_sources(
    files: DataFrame,
    extract: Callable[[DataFrame], DataFrame],
    key: Sequence[str] = FILE_KEY,
) -> DataFrame:
    sources = syntax.with_code_id(files.where(paths.has_java_extension("path")))
    distinct_sources = syntax.deduplicate_contents(sources)
    codes = distinct_sources.select(
        "code_id", F.btrim(java.normalize_code("content"), F.lit(" \n")).alias("code")
    )
    return lookup_join(
        sources.select(*key, "code_id"), extract(codes), ["code_id"]
    ).drop("code_id")


def _code_with_markers() -> Column:
    code = F.col("code")
    for marker, pattern in _MARKER_PATTERNS.items():
        code = F.regexp_replace(code, pattern, f"$0{marker}")
    return code


def _count(character: str, text: Column | str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(character)))).cast("bigint")


def _strip_generics(text: Column) -> Column:
    """Replace angle brackets and their contents with spaces, at any nesting depth."""

    def merge(acc: Column, part: Column) -> Column:
        depth = F.greatest(
            acc.depth + (part == "<").cast("int") - (part == ">").cast("int"), F.lit(0)
        )
        stripped = F.concat(
            acc.kept, F.when(acc.depth + depth == 0, part).otherwise(" ")
        )
        return F.struct(depth.alias("depth"), stripped.alias("kept"))

    parts = F.regexp_extract_all(text, F.lit("[<>]|[^<>]++"), 0)
    return F.aggregate(parts, F.expr("struct(0 AS depth, '' AS kept)"), merge).kept


def _extract_types(codes: DataFrame) -> DataFrame:
    explode_types_sql = """inline(transform(types, (block, i) -> struct(
        i + 1 AS type_no, texts[block.open] AS header,
        filter(
            slice(texts, block.open + 2, block.close - block.open),
            (text, j) -> depths[block.open + 1 + j] = block.level AND NOT opens_type[block.open + 1 + j]) AS own)))"""
    package = F.coalesce(java.declared_package("code"), F.lit(""))
    enriched = codes.withColumns(
        {"java_package": package, "imports": java.imports("code")}
    )
    types_df = with_code_fragments(enriched, _code_with_markers()).selectExpr(
        "code_id", "java_package", "imports", explode_types_sql
    )
    kind, name, clauses = (
        F.regexp_extract("header", _TYPE_HEADER_PATTERN, group) for group in (1, 2, 3)
    )
    return types_df.select(
        *("code_id", "type_no", "java_package"),
        name.alias("type_name"),
        kind.alias("kind"),
        supertypes(clauses).alias("supertypes"),
        F.expr(
            r"bigint(size(filter(own, text -> endswith(text, '\t{')))) AS n_methods"
        ),
        _count("\f", F.array_join("own", "")).alias("n_public_fields"),
        "imports",
    )


def _extract_methods(codes: DataFrame) -> DataFrame:
    def add_type_field(block: Column, index: Column) -> Column:
        name = F.regexp_extract(F.col("texts")[block["open"]], _TYPE_HEADER_PATTERN, 2)
        return block.withField(
            "type", F.struct((index + 1).alias("type_no"), name.alias("type_name"))
        )

    explode_methods_sql = r"""inline(transform(filter(blocks, block -> endswith(texts[block.open], '\t{')), (block, i) -> struct(
        i + 1 AS method_no, headers[i] AS header,
        array_max(filter(types, around -> around.open <= block.open AND block.open < around.close).type) AS type,
        array_join(slice(texts, block.open + 2, block.close - block.open), '') AS body)))"""
    bodies = (
        compute_once(
            with_code_fragments(codes, _code_with_markers()),
            "types",
            F.transform("types", add_type_field),
        )
        .transform(
            compute_once,
            "headers",
            F.regexp_extract_all("code", F.lit(java.METHOD_HEADER), 0),
        )
        .selectExpr("code_id", explode_methods_sql)
    )
    name, parameters = (
        F.regexp_extract("header", java.METHOD_HEADER, group) for group in (1, 2)
    )
    n_parameters = F.when(
        parameters.rlike(r"\S"), _count(",", _strip_generics(parameters)) + 1
    ).otherwise(0)
    return bodies.select(
        *("code_id", "method_no", name.alias("method_name"), "type.*"),
        n_parameters.cast("int").alias("n_parameters"),
        (_count("\n", "header") + _count("\n", "body") + 1).alias("nloc"),
        (java.count_decision_points("body") + 1).alias("ccn"),
        _count("\r", "body").alias("n_empty_catches"),
    )
