"""Resample sources to target mixture weights by replicating each document a Poisson-distributed number of times."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codestrata.frames import compute_once, lookup_join, with_group_aggregates
from codestrata.llm.documents import (
    COPIES_PER_BATCH,
    alias_passthrough_columns,
    replicate_rows,
)
from codestrata.runtime import materialize

# SQL expression for a document's size in each unit. The extra character accounts for the end-of-document separator.
UNIT_SIZE_EXPRS = {"characters": "coalesce(length(text), 0) + 1", "documents": "1"}
# Beyond this many standard deviations, the Poisson tail probability is negligible at double precision.
_TAIL_DEVIATIONS = 9


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    total: float | None = None,
    unit: str = "characters",
) -> DataFrame:
    """Return each ``source`` with its ``size``, target ``share`` and the repetition ``rate`` needed to reach it.

    Shares are ``weights`` normalised over the sources present in ``docs``; unlisted sources get a share of 0. Without
    weights, shares are proportional to ``size ** (1 / temperature)``, which upsamples small sources. ``total`` is the
    target size of the mix and defaults to the corpus size. Null is treated as a separate source, keyed by None in
    ``weights``.
    """
    if unit not in UNIT_SIZE_EXPRS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_SIZE_EXPRS)}")
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [total or 0, *(weights or {}).values()]
    ):
        raise ValueError(
            "need a positive temperature, and weights and a total that are finite and not negative"
        )
    sizes = materialize(
        docs.groupBy("source").agg(F.expr(f"sum({UNIT_SIZE_EXPRS[unit]}) AS size"))
    )
    weighted = sizes.withColumn(
        "weight",
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights),
    )
    return (
        with_group_aggregates(
            weighted, [], "sum(weight) AS all_weights", "sum(size) AS all_sizes"
        )
        .withColumn("share", F.expr("IF(weight > 0, weight / all_weights, 0)"))
        .withColumn(
            "rate",
            F.col("share")
            * (F.col("all_sizes") if total is None else total)
            / F.col("size"),
        )
        .select("source", "size", "share", "rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Replicate each row of ``docs`` by a Poisson sample at its source's ``rate``, then shuffle the result globally.

    Sampling and ordering are determined by the seed and ``doc_id`` (or the text if the id is null), so task retries
    produce the same rows. Duplicate rows get the same sample, and sources without a rate are dropped. ``annotate``
    adds or overwrites ``copy_no``, the zero-based copy index, and ``shuffle_key``, the sort key. Null, empty and very
    long texts and all other columns pass through unchanged. Empty input gives empty output.
    """
    sampling_key = F.concat_ws(
        ":", F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.md5("text"))
    )
    annotation_cols = ["copy_no", "shuffle_key"] if annotate else []
    aliased_cols, restored_cols = alias_passthrough_columns(docs.drop(*annotation_cols))
    keyed_docs = docs.select("source", sampling_key.alias("identity"), *aliased_cols)
    cdf_tables = materialize(_build_poisson_cdf_tables(rates))

    def resample(source_cdfs: DataFrame, spread: bool) -> DataFrame:
        draws = compute_once(
            lookup_join(keyed_docs, source_cdfs, ["source"]),
            "draw",
            _hash52(F.col("identity")) / 2.0**52,
        )
        n_copies = F.expr(
            "fewest + size(filter(thresholds, threshold -> threshold <= draw))"
        )
        return replicate_rows(draws.withColumn("copies", n_copies), spread)

    # Spread heavily upsampled sources across tasks to avoid skew when a few documents have very many copies each.
    is_high_rate = F.col("fewest") > COPIES_PER_BATCH
    resampled = resample(cdf_tables.where(~is_high_rate), False).union(
        resample(cdf_tables.where(is_high_rate), True)
    )
    shuffled = resampled.withColumn(
        "shuffle_key", _hash52(F.concat_ws(":", "identity", "copy_no"))
    )
    return shuffled.orderBy("shuffle_key", "identity").select(
        *restored_cols, *annotation_cols
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.create_map(
        *(F.lit(value) for entry in by_source.items() for value in entry)
    ).cast("map<string, double>")
    mapped_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _hash52(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Return the Poisson CDF of each ``source`` as ``thresholds``, one per count starting at ``fewest``.

    Each probability is derived from the previous one in log space, so large rates do not overflow.
    """
    half_width = f"{_TAIL_DEVIATIONS} * (sqrt(rate) + 2)"
    counts_expr = f"explode(sequence(greatest(0, floor(rate - {half_width})), ceil(rate + {half_width}))) AS n"
    running_window = Window.partitionBy("source").orderBy("n")
    return (
        rates.where("rate > 0")
        .selectExpr("source", "rate", counts_expr)
        .withColumn(
            "mass",
            F.exp(F.sum(F.expr("IF(n = 0, 0, ln(rate / n))")).over(running_window)),
        )
        .withColumn(
            "threshold",
            F.sum("mass").over(running_window)
            / F.sum("mass").over(Window.partitionBy("source")),
        )
        .groupBy("source")
        .agg(
            F.min("n").alias("fewest"),
            F.sort_array(F.collect_list("threshold")).alias("thresholds"),
        )
    )
