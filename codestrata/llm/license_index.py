"""Sparse TF-IDF index of licence templates over unigrams and bigrams, with cosine similarity scoring.

Term weights combine log-scaled term frequency with IDF computed over the templates. An out-of-vocabulary term gets the
minimum IDF, the same as a term found in every template. A text's score is therefore independent of other texts, and the
join only matches terms that it shares with a template.
"""

import tomllib
from collections.abc import Callable, Iterable
from importlib import resources
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.frames import compute_once, string_array, with_group_aggregates
from codestrata.llm.license_statements import SPDX_TAG_PATTERN, SPDX_TAG_KEYWORD
from codestrata.runtime import materialize, materialize_with_metrics

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
MAX_BROADCAST_BYTES = 16 * 2**20
# Templates of up to this many words only name the licence, so their version number must match.
LICENSE_NAME_WORDS = 20
BIGRAMS_SQL = (
    "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
)

_TERM_OVERHEAD_BYTES = 96


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Load the bundled headers, titles, short licences and one-line notices as ``license`` and ``text`` rows."""
    catalog = tomllib.loads(
        resources.files(__package__)
        .joinpath("license_templates.toml")
        .read_text("utf-8")
    )
    rows = [
        (RIGHTS_RESERVED, "All rights reserved"),
        (RIGHTS_RESERVED, "Copyright (c), all rights reserved"),
    ]
    for identifier, entry in catalog.items():
        notices = [
            prefix + name
            for name in entry.get("names", [])
            for prefix in ("", "This work is licensed under the ")
        ]
        texts = [
            f"License: {identifier}",
            *notices,
            *entry.get("titles", []),
            *entry.get("texts", []),
        ]
        rows += [(identifier, text) for text in texts]
    identifiers, texts = map(string_array, zip(*rows))
    return (
        spark.range(1)
        .select(F.inline(F.arrays_zip(identifiers, texts)))
        .toDF("license", "text")
    )


def normalize_license_text(text: Column) -> Column:
    """Lowercase the text, normalize spelling and versions (2.0 becomes 2), and replace each SPDX tag with one token."""
    tags_replaced = F.regexp_replace(
        F.lower(text), SPDX_TAG_PATTERN, f" {SPDX_TAG_KEYWORD} "
    )
    return F.regexp_replace(
        F.replace(tags_replaced, F.lit("licence"), F.lit("license")),
        r"\.(?<=\d\.)0\b",
        "",
    )


def tokenize_words(column_name: str) -> Column:
    """Normalize a text column and tokenize it into words and version numbers."""
    return F.regexp_extract_all(
        normalize_license_text(F.col(column_name)), F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0
    )


class TemplateIndex:
    """Inverted index over a DataFrame of templates with ``license`` and ``text`` columns.

    ``terms`` maps each ``term`` to its IDF (``rarity``) and posting list (``holders``). A posting has the ``license``
    and ``template``, the term's L2-normalized ``weight``, and whether it ``confirms`` the licence version. Every
    template includes the empty term with zero weight. The table is broadcast only if its estimated size is at most
    ``max_broadcast_bytes``. ``longest`` is the word count of the longest template.
    """

    def __init__(
        self, templates: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        size_sql = f"coalesce(sum(octet_length(term) + octet_length(license) + {_TERM_OVERHEAD_BYTES}), 0)"
        metrics = size_sql, "coalesce(max(n_words), 1)"
        self._weights, n_bytes, self.longest = materialize_with_metrics(
            _compute_template_weights(templates), *metrics
        )
        self._is_small = n_bytes <= max_broadcast_bytes
        postings = F.expr(
            "collect_set(struct(license, template, weight, confirms)) AS holders"
        )
        empty_term_exprs = (
            "'' AS term",
            "0D AS rarity",
            "0D AS weight",
            "false AS confirms",
        )
        empty_terms = self._weights.selectExpr("license", "template", *empty_term_exprs)
        terms = materialize(
            self._weights.select(*empty_terms.columns)
            .union(empty_terms)
            .groupBy("term", "rarity")
            .agg(postings)
        )
        self.terms = terms.hint("broadcast" if self._is_small else "merge")

    def similarities(self, notices: DataFrame) -> DataFrame:
        """Return the cosine ``similarity`` of each notice to the closest template of each ``license``.

        ``notices`` has a ``notice`` id and its ``text``. A template that only names a licence and its version does not
        match a text that lacks the version number.
        """
        # Shuffle the texts by notice once, so the far more numerous term rows need no further shuffle.
        tokenized = compute_once(
            notices.dropDuplicates(["notice"]), "words", tokenize_words("text")
        )
        norm_posting_sql = "struct(string(NULL) AS license, 0L AS template, own_weight AS weight, false AS confirms)"
        return (
            _compute_term_frequencies(tokenized, "notice")
            .join(self.terms, "term", "left")
            .withColumn("own_weight", F.expr("frequency * coalesce(rarity, 1)"))
            .selectExpr(
                "notice",
                "own_weight",
                f"inline(concat(array({norm_posting_sql}), coalesce(holders, array())))",
            )
            .groupBy("notice", "license", "template")
            .agg(
                F.expr("sum(own_weight * weight) AS product"),
                F.expr("max(confirms) AS is_confirmed"),
            )
            .withColumn(
                "norm",
                F.expr(
                    "sqrt(max(IF(license IS NULL, product, NULL)) OVER (PARTITION BY notice))"
                ),
            )
            .where("is_confirmed")
            .groupBy("notice", "license")
            .agg(F.expr("round(max(product / norm), 6) AS similarity"))
        )

    def cue_test(
        self, min_similarity: float, extra_cues: Iterable[str]
    ) -> Callable[[Column], Column]:
        """Build a prefilter that checks the output of :func:`normalize_license_text` for cue terms.

        A text must contain a cue to reach ``min_similarity`` with any template, because cosine similarity is bounded by
        the norm of the template's weights on the shared terms. The terms most likely to occur in unrelated text are
        excluded while their cumulative norm stays below the threshold: words of up to five letters, their bigrams, then
        progressively longer words with their bigrams. The remaining terms and ``extra_cues`` are the cues. The order
        does not affect which matches are found. If the index is too large to broadcast, every non-null text passes.
        """
        if not self._is_small:
            return F.isnotnull
        max_word_length_sql = (
            "array_max(transform(split(term, ' '), word -> length(word)))"
        )
        common_first_order = f"greatest({max_word_length_sql}, 5), contains(term, ' '), length(term), term"
        running_sum_sql = f"sum(weight * weight) OVER (PARTITION BY template ORDER BY {common_first_order})"
        with_bounds = self._weights.withColumn(
            "bound", F.expr(f"round(sqrt({running_sum_sql}), 6)")
        )
        cues = {
            *extra_cues,
            *with_bounds.where(F.col("bound") >= min_similarity)
            .agg(F.collect_set("term"))
            .first()[0],
        }
        minimal_cues = sorted(
            cue for cue in cues if " " not in cue or cues.isdisjoint(cue.split())
        )
        word_cues, number_cues = (
            [cue for cue in minimal_cues if cue[0].isalpha() == is_alpha]
            for is_alpha in (True, False)
        )
        # The leading character class fails fast on letters, so cues are only tried at possible word starts and digits.
        pattern = rf"[^a-z](?:{_build_trie_regex(word_cues)}|(?<=\d)(?<=(?={_build_trie_regex(number_cues)})\d))"
        return lambda text: F.concat(F.lit(" "), text).rlike(pattern)


def _build_trie_regex(cues: list[str]) -> str:
    """Build a trie-structured regex from sorted cues. Matches end at a possible word or number boundary."""
    char_patterns = {".": r"\.", " ": r"[^\p{L}\d]*+"}
    branches = [
        (
            char_patterns.get(char, char)
            + _build_trie_regex([cue[1:] for cue in group])
            if char
            else r"(?:(?![a-z])|(?<=\d))"
        )
        for char, group in groupby(cues, itemgetter(slice(1)))
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


def _compute_template_weights(templates: DataFrame) -> DataFrame:
    """Compute the IDF (``rarity``) and L2-normalized ``weight`` of each ``term`` per ``license`` and ``template``."""
    version_token = F.try_element_at(
        F.filter(tokenize_words("license"), lambda word: word.rlike(r"^\d")), F.lit(-1)
    )
    version = F.when(
        (F.size("words") <= LICENSE_NAME_WORDS)
        & F.array_contains("words", version_token),
        version_token,
    )
    tokenized = (
        templates.select("license", tokenize_words("text").alias("words"))
        .dropna()
        .distinct()
    )
    metadata_cols = {
        "template": F.xxhash64("license", "words"),
        "n_words": F.size("words"),
        "version": version,
    }
    tokenized, n_templates = materialize_with_metrics(
        tokenized.withColumns(metadata_cols), "count(*)"
    )
    idf_sql = f"1 + ln({n_templates + 1} / (count(*) + 1)) AS rarity"
    with_idf = with_group_aggregates(
        _compute_term_frequencies(tokenized, "license", *metadata_cols),
        ["term"],
        idf_sql,
    )
    weight_sql = "frequency * rarity / sqrt(sum(pow(frequency * rarity, 2)) OVER (PARTITION BY template)) AS weight"
    return with_idf.selectExpr(
        "*", weight_sql, "version IS NULL OR term = version AS confirms"
    )


def _compute_term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the log-scaled ``frequency`` of each unigram and bigram in ``words``, counting by sorting within each row."""
    run_ends_sql = "filter(transform(terms, (term, i) -> i + 1), n -> terms[n - 1] IS DISTINCT FROM get(terms, n))"
    frequency_sql = "struct(terms[n - 1] AS term, 1 + ln(n - coalesce(get(ends, i - 1), 0)) AS frequency)"
    return (
        compute_once(
            texts, "terms", F.expr(f"sort_array(concat(words, {BIGRAMS_SQL}))")
        )
        .transform(compute_once, "ends", F.expr(run_ends_sql))
        .selectExpr(*key_cols, f"inline(transform(ends, (n, i) -> {frequency_sql}))")
    )
