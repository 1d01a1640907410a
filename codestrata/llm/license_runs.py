"""Score every run of adjacent lines against the licence templates without materializing the text of each run.

Files are split into blocks that overlap by the longest template's length, so a long file is spread across tasks. Cosine
similarity is bounded by the norm of the template's weights on the block's terms, which prunes most templates and blocks.
In the remaining blocks, dot products and norms are computed as running sums of per-line increments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once
from codestrata.llm.license_index import BIGRAMS_SQL, TemplateIndex, tokenize_words

_MAX_SPANS_PER_BLOCK = 3
_BLOCK_KEY = ["notices_id", "block"]
_RUN_KEY = [*_BLOCK_KEY, "start", "stop", "passage_stop"]


def match_line_runs(
    lines: DataFrame, index: TemplateIndex, min_similarity: float
) -> DataFrame:
    """Return a row per run of lines (``start`` to ``stop``) and ``license`` whose ``similarity`` meets the threshold.

    ``lines`` has the file's ``notices_id``, each line's ``text``, its ``start``, ``stop`` and ``passage_stop`` as word
    offsets, and the ``previous`` word. A run may extend to the line that takes it past the longest template's length.
    """
    block_size = _MAX_SPANS_PER_BLOCK * index.longest
    block_ids = F.expr(
        f"explode(sequence(greatest(start - {index.longest}, 0) div {block_size}, start div {block_size}))"
    )
    block_lines = lines.withColumn("block", block_ids).repartition(*_BLOCK_KEY)
    run_starts = block_lines.groupBy(*_BLOCK_KEY).agg(
        F.expr(
            f"collect_list(IF(start div {block_size} = block, start, NULL)) AS starts"
        )
    )
    candidate_blocks = _find_candidate_templates(
        _extract_terms(block_lines), index, min_similarity
    ).join(run_starts, _BLOCK_KEY)

    running_window = (
        "OVER (PARTITION BY notices_id, block, start, template ORDER BY stop)"
    )
    norm_sql = "sqrt(max(IF(license IS NULL, product, NULL)) OVER (PARTITION BY notices_id, block, start, stop))"
    return (
        _steps(_extract_terms(block_lines), candidate_blocks, index)
        .selectExpr(
            *_RUN_KEY,
            "license",
            f"sum(step) {running_window} AS product",
            f"max(confirms) {running_window} AS is_confirmed",
        )
        .withColumn("similarity", F.expr(f"round(product / {norm_sql}, 6)"))
        .where(F.col("is_confirmed") & (F.col("similarity") >= min_similarity))
        .groupBy(*_RUN_KEY, "license")
        .agg(F.max("similarity").alias("similarity"))
        .drop("block")
    )


def _extract_terms(lines: DataFrame) -> DataFrame:
    """Explode each line into the terms that end in it. A ``term`` counts for runs that start at or before ``since``.

    A bigram spanning two lines only counts for runs that include both. The empty term ensures that every line produces
    an increment for every template.
    """
    terms_sql = (
        f"concat(array(concat(previous, ' ', words[0]), ''), words, {BIGRAMS_SQL})"
    )
    return (
        compute_once(lines, "words", tokenize_words("text"))
        .selectExpr(*_RUN_KEY, f"posexplode({terms_sql}) AS (position, term)")
        .where("term IS NOT NULL")
        .selectExpr(*_RUN_KEY, "term", "IF(position = 0, start - 1, start) AS since")
    )


def _find_candidate_templates(
    terms: DataFrame, index: TemplateIndex, min_similarity: float
) -> DataFrame:
    """Return the blocks in which a run could match a template, with the candidate templates in ``viable``."""
    return (
        terms.join(index.terms, "term", "left_semi")
        .select(*_BLOCK_KEY, "term")
        .distinct()
        .join(index.terms, "term")
        .select(*_BLOCK_KEY, F.inline("holders"))
        .groupBy(*_BLOCK_KEY, "template")
        .agg(F.expr("round(sqrt(sum(weight * weight)), 6) AS bound"))
        .where(F.col("bound") >= min_similarity)
        .groupBy(*_BLOCK_KEY)
        .agg(F.collect_list("template").alias("viable"))
    )


def _steps(terms: DataFrame, blocks: DataFrame, index: TemplateIndex) -> DataFrame:
    """Compute the increment that a run's last line adds to its dot product with each candidate template.

    Rows with a null ``license`` hold the increment to the run's squared norm.
    """
    prior_counts_sql = """collect_list(struct(since, n)) OVER (
        PARTITION BY notices_id, block, term ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    candidate_postings_sql = "coalesce(filter(holders, holder -> array_contains(viable, holder.template)), array())"
    norm_posting_sql = "struct(string(NULL) AS license, 0L AS template, after + before AS weight, false AS confirms)"
    return (
        terms.groupBy(*_RUN_KEY, "term", "since")
        .agg(F.count("*").alias("n"))
        .withColumn("earlier", F.expr(prior_counts_sql))
        .join(blocks.hint("merge"), _BLOCK_KEY)
        .join(index.terms, "term", "left")
        .withColumns(
            {
                "rarity": F.expr("coalesce(rarity, 1)"),
                "holders": F.expr(candidate_postings_sql),
            }
        )
        .withColumn(
            "start",
            F.expr(
                f"explode(filter(starts, s -> s BETWEEN start - {index.longest} AND since))"
            ),
        )
        .withColumn(
            "n_before",
            F.expr(
                "aggregate(earlier, 0L, (total, e) -> total + IF(e.since >= start, e.n, 0))"
            ),
        )
        .withColumn(
            "before", F.expr("IF(n_before = 0, 0, rarity * (1 + ln(n_before)))")
        )
        .withColumn("after", F.expr("rarity * (1 + ln(n_before + n))"))
        .selectExpr(
            *_RUN_KEY,
            "after - before AS growth",
            f"inline(concat(array({norm_posting_sql}), holders))",
        )
        .groupBy(*_RUN_KEY, "license", "template")
        .agg(
            F.expr("sum(growth * weight) AS step"), F.expr("max(confirms) AS confirms")
        )
    )
