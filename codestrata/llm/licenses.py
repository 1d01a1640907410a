"""Detect each file's licence by matching its notices to templates with TF-IDF cosine, or inherit it from its folder."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, lookup_join, union_all
from codestrata.llm import license_statements as statements
from codestrata.llm.documents import alias_passthrough_columns
from codestrata.llm.license_index import (
    RIGHTS_RESERVED,
    TemplateIndex,
    load_default_templates,
    normalize_license_text,
    tokenize_words,
)
from codestrata.llm.license_runs import match_line_runs
from codestrata.runtime import materialize

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"

_OUTPUT_COLUMNS = ("license", "similarity", "license_path", "inherited", "licenses")
_LOCATION_KEY = ["notices_id", "start", "stop", "passage_stop"]
_LICENSE_FILE = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]+|\.(?:txt|md|rst|lesser|lib))?$"
)
# Matches a block comment, consecutive line comments, or any other single line.
_PASSAGE = r"(?dm)^[ \t]*+(?:/\*(?s:.*?)(?:\*/|\z)|<!--(?s:.*?)(?:-->|\z))|(?:^[ \t]*+(?:#|//|--|;|%).*+\n?+)++|.++"
_COMMENT_START = r"(?dm)^[ \t]*+(?:/[*/]|<!--|--|[#;%])"
_PARAGRAPH_BREAK = r"\n[ \t\r]*+\n"
_LINE_BREAK = r"\R"
# Do not treat the full stop in "v. 2.0" as a sentence boundary.
_SENTENCE_BREAK = r"(?<=[.!?])(?<!\bv\.)\s"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence for each row of ``repository``, ``path`` and ``text``, replacing the text with the result.

    The whole file is searched for notices, regardless of length: comment blocks, paragraphs, lines, their sentences,
    and all runs of adjacent lines up to the length of the longest template. The licence comes from the first notice
    that reaches ``min_similarity`` with a template, or from the best match that overlaps it or shares its line or
    comment block. Any grant takes precedence over a bare "all rights reserved". A file named like ``LICENSE`` or
    ``COPYING`` is first classified by its best-matching prefix, up to the whole text, so that its own licence takes
    precedence over any bundled after it.

    Explicit statements take precedence over adjacent matches and are never fuzzy-matched to the nearest template:

    - An SPDX tag yields its full expression. Each identifier must exactly match its ``License: {identifier}`` template,
      ignoring ``-only`` and ``-or-later``, and is ``NOASSERTION`` otherwise.
    - A grant with no overlapping match, such as "licensed under" an unknown licence, is ``NOASSERTION``.
    - A negated grant is excluded from matching. If the file has no other notice, it is ``NOASSERTION``.

    A file with no result of its own inherits from the licence file in its own folder or the nearest ancestor. An
    unmatched licence file is ``NOASSERTION`` and shadows those in higher folders.

    The output columns overwrite any with the same names: ``license``, ``similarity``, ``license_path`` (the source
    file of the result), ``inherited``, and ``licenses`` (every licence named by the file's notices, or by the licence
    files in the folder it inherits from). Use ``licenses`` for conservative filtering. All are null if no licence
    applies. Ties are broken alphabetically by licence or path. Duplicate rows are preserved, null text is treated as
    empty, and a null repository is treated as a regular key. A file with a null path takes no part in inheritance.
    Both slashes and backslashes are path separators. Empty input produces empty output.
    """
    index = TemplateIndex(templates or load_default_templates(files.sparkSession))
    has_cue = index.cue_test(min_similarity, statements.LICENSE_KEYWORDS)
    path_parts = F.expr(
        r"filter(split(path, '[/\\\\]'), part -> part NOT IN ('', '.'))"
    )
    is_license_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE), F.lit(False)
    )
    aliased_cols, restored_cols = alias_passthrough_columns(
        files.drop("text", *_OUTPUT_COLUMNS)
    )
    annotated_files = materialize(
        files.select(
            *aliased_cols,
            "repository",
            "path",
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "folder"
            ),
            is_license_file.alias("is_license_file"),
            F.when(
                has_cue(normalize_license_text(F.col("text"))), F.lower("text")
            ).alias("text"),
        ).withColumns(
            {
                "notices_id": F.expr(
                    "unhex(md5(to_json(struct(is_license_file, text))))"
                ),
                "denies": F.col("text").rlike(statements.DENIAL_PATTERN),
            }
        )
    )
    detected_licenses = materialize(
        _resolve_file_licenses(
            _find_notices(annotated_files, index, has_cue, min_similarity)
        )
    )
    file_licenses = lookup_join(
        annotated_files.drop("text"), detected_licenses, ["notices_id"], "left"
    ).withColumn(
        "own",
        F.expr(f"""IF(license IS NOT NULL OR is_license_file OR denies, struct(
                coalesce(license, '{UNRECOGNISED}') AS license, similarity, path AS license_path, false AS inherited,
                coalesce(licenses, array('{UNRECOGNISED}')) AS licenses
            ), NULL)"""),
    )
    with_inherited = lookup_join(
        file_licenses,
        _resolve_inherited_licenses(file_licenses),
        ["repository", "folder"],
        "left",
    )
    return with_inherited.withColumn("verdict", F.coalesce("own", "from_above")).select(
        *restored_cols, "verdict.*"
    )


def _find_notices(
    annotated_files: DataFrame,
    index: TemplateIndex,
    has_cue: Callable[[Column], Column],
    min_similarity: float,
) -> DataFrame:
    """Find each ``license`` mention per ``notices_id``: a file prefix, template match, SPDX tag or unrecognised grant.

    Files are deduplicated before segmentation and segments before scoring, so shared content is processed only once.
    """
    texts = annotated_files.where("text IS NOT NULL").select(
        "notices_id", "is_license_file", "denies", "text"
    )
    without_denials = F.when(
        F.col("denies"), F.regexp_replace("text", statements.DENIAL_PATTERN, " not ")
    ).otherwise(F.col("text"))
    texts = compute_once(texts.dropDuplicates(["notices_id"]), "text", without_denials)
    segments = materialize(_pieces(texts, has_cue, index.longest))
    lines = segments.where("kind = 'line'")

    candidates = segments.where("kind != 'line'").selectExpr(
        *_LOCATION_KEY, "'match' AS form", "text"
    )
    candidates, operands = candidates.unionByName(
        _extract_leading_paragraphs(texts.where("is_license_file"))
    ), _extract_spdx_operands(lines)
    candidates, operands = (
        df.withColumn("notice", F.expr("unhex(md5(text))"))
        for df in (candidates, operands)
    )
    scores = index.similarities(
        union_all(df.select("notice", "text") for df in (candidates, operands))
    )
    scores = materialize(scores.where(F.col("similarity") >= min_similarity))

    run_matches = match_line_runs(lines, index, min_similarity).withColumn(
        "form", F.lit("match")
    )
    matches = (
        lookup_join(candidates.drop("text"), scores, ["notice"])
        .drop("notice")
        .unionByName(materialize(run_matches))
    )
    grants = segments.where(
        (F.col("kind") == "sentence of a paragraph")
        & F.col("text").rlike(statements.GRANT_PATTERN)
    )
    grants = grants.selectExpr(
        *_LOCATION_KEY, "'grant' AS form", f"'{UNRECOGNISED}' AS license"
    )
    return (
        union_all([matches, grants])
        .withColumn("licenses", F.array("license"))
        .unionByName(_normalize_spdx_expressions(operands, scores))
    )


def _extract_leading_paragraphs(texts: DataFrame) -> DataFrame:
    """Return prefixes of 1, 2, 4, ... paragraphs, all located at the first word. Doubling keeps the row count low."""
    exponents_sql = "sequence(0, int(ceil(log2(size(paragraphs)))))"
    prefixes_sql = f"transform({exponents_sql}, n -> array_join(slice(paragraphs, 1, shiftleft(1, n)), '\n'))"
    location_exprs = (
        "0L AS start",
        "1L AS stop",
        "1L AS passage_stop",
        "'opening' AS form",
    )
    with_paragraphs = compute_once(
        texts, "paragraphs", F.split("text", _PARAGRAPH_BREAK)
    )
    return with_paragraphs.selectExpr(
        "notices_id", *location_exprs, f"explode({prefixes_sql}) AS text"
    )


def _pieces(
    texts: DataFrame, has_cue: Callable[[Column], Column], context_words: int
) -> DataFrame:
    """Return segments of each ``kind`` that contain a cue, plus lines starting within ``context_words`` of a cue line.

    ``start`` and ``stop`` are word offsets. ``passage_stop`` is the end of the comment block, or else the line, in which
    a segment ends. A bigram cue that spans two segments counts for the later one, which carries the ``previous`` word.
    """
    # Skip passages for texts without comments, where they would only duplicate the lines.
    passages = F.when(
        F.col("text").rlike(_COMMENT_START),
        F.regexp_extract_all("text", F.lit(_PASSAGE), 0),
    )
    segments_by_kind = {
        "line": F.split("text", _LINE_BREAK),
        "passage": passages,
        "paragraph": F.split("text", _PARAGRAPH_BREAK),
    }
    segments_by_kind |= {
        f"sentence of a {kind}": F.flatten(
            F.transform(segments, lambda segment: F.split(segment, _SENTENCE_BREAK))
        )
        for kind, segments in segments_by_kind.items()
    }
    segmentations = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), segments.alias("pieces"))
            for kind, segments in segments_by_kind.items()
        )
    )
    position_window = "OVER (PARTITION BY notices_id, kind ORDER BY position)"
    context_window = f"OVER (PARTITION BY notices_id, kind ORDER BY start RANGE BETWEEN {context_words} PRECEDING AND {context_words} FOLLOWING)"
    next_stop_sql = "min(IF(kind = '{}', stop, NULL)) OVER (PARTITION BY notices_id ORDER BY stop DESC)".format
    passage_stop_sql = f"coalesce({next_stop_sql('passage')}, {next_stop_sql('line')}, stop) AS passage_stop"
    return (
        texts.select("notices_id", F.inline(segmentations))
        .selectExpr("notices_id", "kind", "posexplode(pieces) AS (position, text)")
        .transform(compute_once, "words", tokenize_words("text"))
        .where("size(words) > 0")
        .selectExpr(
            "notices_id",
            "kind",
            "position",
            "text",
            "size(words) AS n_words",
            "concat_ws(' ', words) AS plain",
        )
        .selectExpr(
            "*",
            f"sum(n_words) {position_window} AS stop",
            f"lag(substring_index(plain, ' ', -1)) {position_window} previous",
        )
        .transform(
            compute_once, "has_cue", has_cue(F.concat_ws(" ", "previous", "plain"))
        )
        .selectExpr(
            "notices_id",
            "kind",
            "stop - n_words AS start",
            "stop",
            "previous",
            "text",
            "has_cue",
        )
        .where("has_cue OR kind IN ('line', 'passage')")
        .selectExpr(
            "*", passage_stop_sql, f"max(has_cue) {context_window} AS is_near_cue"
        )
        .where("has_cue OR kind = 'line' AND is_near_cue")
        .select(*_LOCATION_KEY, "kind", "previous", "text")
    )


def _extract_spdx_operands(lines: DataFrame) -> DataFrame:
    """Explode SPDX expressions into one row per ``token``. Identifiers also get the ``text`` used to score them."""
    identifier_sql = "regexp_replace(token, '(-only|-or-later|[+])$', '')"
    return (
        lines.select(
            *_LOCATION_KEY,
            F.posexplode(
                F.regexp_extract_all("text", F.lit(statements.SPDX_TAG_PATTERN))
            ).alias("tag_no", "tag"),
        )
        .selectExpr(
            *_LOCATION_KEY,
            "tag_no",
            "posexplode(regexp_extract_all(tag, '[()]|[^() \t]+', 0)) AS (position, token)",
        )
        .withColumn(
            "text",
            F.expr(
                f"IF(token IN ('(', ')', 'and', 'or', 'with'), NULL, 'license ' || {identifier_sql})"
            ),
        )
    )


def _normalize_spdx_expressions(operands: DataFrame, scores: DataFrame) -> DataFrame:
    """Rebuild each SPDX expression as a ``license``, mapping identifiers to their template names or ``NOASSERTION``."""
    exact_matches = (
        scores.where("similarity = 1")
        .groupBy("notice")
        .agg(F.min("license").alias("license"))
    )
    expression_sql = "array_join(sort_array(collect_list(struct(position, coalesce(license, upper(token)) AS word))).word, ' ')"
    return (
        lookup_join(operands, exact_matches, ["notice"], "left")
        .withColumn(
            "license",
            F.expr(f"IF(text IS NULL, NULL, coalesce(license, '{UNRECOGNISED}'))"),
        )
        .groupBy(*_LOCATION_KEY, "tag_no", F.lit("tag").alias("form"))
        .agg(
            F.expr(
                f"replace(replace({expression_sql}, '( ', '('), ' )', ')') AS license"
            ),
            F.expr(f"IF(bool_or(license = '{UNRECOGNISED}'), NULL, 1D) AS similarity"),
            F.collect_set("license").alias("licenses"),
        )
        .drop("tag_no")
    )


def _resolve_file_licenses(notices: DataFrame) -> DataFrame:
    """Select each file's primary ``license`` with its ``similarity``, and collect all of its ``licenses``.

    A match is kept only if no match for the same licence with the same start or stop scores higher. Otherwise a long
    header, extended over the preceding lines, would overlap and displace an earlier notice. Only the best match in each
    overlapping group is listed.
    """
    is_reserved = f"license = '{RIGHTS_RESERVED}'"
    partition_clause = f"PARTITION BY notices_id, {is_reserved}, form = 'opening'"
    max_similarity_exprs = [
        f"max(similarity) OVER (PARTITION BY notices_id, form, license, {boundary})"
        for boundary in ("start", "stop")
    ]
    preceding_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    candidates = (
        notices.repartition("notices_id")
        .withColumn("best", F.greatest(*map(F.expr, max_similarity_exprs)))
        .where("similarity <=> best")
        .selectExpr(
            "*",
            f"coalesce(max(IF(form = 'grant', NULL, stop)) OVER ({partition_clause} ORDER BY start {preceding_frame}), 0) AS known_until",
            f"min(IF(form = 'grant', NULL, start)) OVER ({partition_clause} ORDER BY start DESC) AS known_from",
            f"bool_or(form = 'opening' AND NOT {is_reserved}) OVER (PARTITION BY notices_id) AS is_license_text",
        )
        .where(
            "form != 'grant' OR known_until <= start AND stop <= coalesce(known_from, stop)"
        )
        .withColumn(
            "is_later", F.expr(f"start >= min(passage_stop) OVER ({partition_clause})")
        )
        # Ignore later grants in a full licence text, which uses grant wording throughout.
        .where("NOT (form = 'grant' AND is_later AND is_license_text)")
        .withColumn(
            "overlap",
            F.expr(
                f"max(IF(known_until <= start, start, NULL)) OVER ({partition_clause} ORDER BY start)"
            ),
        )
    )
    form_priority = "CASE form WHEN 'match' THEN 2 WHEN 'opening' THEN 1 ELSE 0 END"
    rank_order = f"{form_priority}, -coalesce(similarity, 1), start, -stop, license"
    is_listed = f"form = 'tag' OR row_number() OVER ({partition_clause}, overlap ORDER BY {rank_order}) = 1 AND NOT {is_reserved}"
    return (
        candidates.withColumn("is_listed", F.expr(is_listed))
        .groupBy("notices_id")
        .agg(
            F.expr(
                f"min(struct({is_reserved}, is_later, {rank_order}, similarity, licenses)) AS first"
            ),
            F.expr("flatten(collect_set(IF(is_listed, licenses, NULL))) AS listed"),
        )
        .selectExpr(
            "notices_id",
            "first.license",
            "first.similarity",
            "array_union(first.licenses, listed) AS licenses",
        )
        .withColumn("licenses", F.sort_array("licenses"))
    )


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return the result inherited from the nearest licence files as ``from_above``, per ``repository`` and ``folder``."""
    rank_order = f"own.license = '{UNRECOGNISED}', own.license = '{RIGHTS_RESERVED}', -similarity, path"
    best_license = F.expr(f"min(struct({rank_order}, own)).own").withField(
        "inherited", F.lit(True)
    )
    folder_licenses = (
        file_licenses.where("is_license_file")
        .withColumn("named", F.explode("own.licenses"))
        .groupBy("repository", F.col("folder").alias("ancestor"))
        .agg(
            best_license.withField(
                "licenses", F.sort_array(F.collect_set("named"))
            ).alias("verdict")
        )
    )
    ancestors_sql = "explode(transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))) AS ancestor"
    folders = (
        file_licenses.where("folder IS NOT NULL")
        .select("repository", "folder")
        .distinct()
    )
    return (
        lookup_join(
            folders.selectExpr("*", ancestors_sql),
            folder_licenses,
            ["repository", "ancestor"],
        )
        .groupBy("repository", "folder")
        .agg(F.expr("max_by(verdict, size(ancestor)) AS from_above"))
    )
