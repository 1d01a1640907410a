"""One-to-one matching of old and new items, such as the files or methods of a commit, by set similarity.

The result is equivalent to comparing all pairs in a group and greedily selecting the best pair of unmatched items.
That is quadratic in the size of a commit, so pairs are pruned in three ways that do not change the result:

- In a large group, a pair that shares rare elements is matched early if no competing pair could beat it.
- Two similar sets must share one of their rarest elements (prefix filtering).
- Items that differ only in elements absent from the other side are interchangeable. They are compared once, as an
  equivalence class (a *family*), and their members are matched in order.

Elements are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, union_all, with_group_aggregates
from codestrata.operators.running import with_running_totals
from codestrata.runtime import materialize

SIDE_PREDICATES = {"old": "NOT is_new", "new": "is_new"}
OVERLAP_RATIO_SQL = "n_shared / greatest(old_size, new_size)"
JACCARD_SQL = "n_shared / (old_size + new_size - n_shared)"


@dataclass(frozen=True)
class Similarity:
    """One of the two SQL formulas above, and the ``threshold`` a pair must reach (or exceed, if ``strictly``)."""

    formula: str
    threshold: float
    strictly: bool = False

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"a similarity threshold must be above 0 and at most 1, got {self.threshold}"
            )


@dataclass(frozen=True)
class MatchingLimits:
    """Pair-count thresholds that select the execution strategy. They do not affect the result."""

    large_group: int = 2**14
    rare_element: int = 16
    one_task: int = 2**20


def pair_by_similarity(
    items: DataFrame,
    group: Sequence[str],
    similarity: Similarity,
    tiebreak_order: Sequence[str] = tuple(SIDE_PREDICATES),
    effort: MatchingLimits = MatchingLimits(),
) -> DataFrame:
    """Return the ``old`` and ``new`` ids of each matched pair, with its ``similarity``.

    ``items`` has the ``group`` columns, ``is_new``, a sortable ``id`` and the distinct ``elements``. The SQL
    expressions in ``tiebreak_order`` break ties and must never prefer a higher id. Empty sets stay unmatched.
    """
    order = ["-similarity", *tiebreak_order]
    hashed_elements_sql = (
        "transform(elements, element -> xxhash64(element)) AS elements"
    )
    items = materialize(items.selectExpr(*group, "is_new", "id", hashed_elements_sql))
    matches = []
    pair_counts = items.groupBy(*group).agg(
        F.expr("count_if(is_new) * count_if(NOT is_new) AS n_pairs")
    )
    large_groups = pair_counts.where(F.col("n_pairs") > effort.large_group)
    if not large_groups.isEmpty():
        item_sets = _find_shared_elements(
            lookup_join(items, large_groups, group, "left_semi"), group, effort
        )
        matches.append(
            materialize(_find_dominant_pairs(item_sets, group, similarity, order))
        )
        items = unpaired(items, matches[0], group)
    candidates = _candidates(
        _find_shared_elements(items, group, effort), group, similarity
    )
    return union_all([*matches, greedy_pairs(candidates, group, order, effort)])


def greedy_pairs(
    candidates: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    effort: MatchingLimits = MatchingLimits(),
) -> DataFrame:
    """Select candidates greedily in the SQL ``order``, using each ``old`` and ``new`` id at most once per group.

    A pair that ranks first for both of its items is always selected. While a group is too large for one task, these
    mutual best pairs are selected in bulk, as long as that keeps shrinking it. The rest are matched in a streaming pass.
    """
    matches, previous_max_size = [], float("inf")
    while True:
        candidates = materialize(candidates)
        max_group_size = (
            candidates.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
        )
        if (
            max_group_size <= effort.one_task
            or max_group_size > 0.9 * previous_max_size
        ):
            return union_all([*matches, _match_greedily(candidates, group, order)])
        matches.append(materialize(_filter_mutual_best_pairs(candidates, group, order)))
        for side in SIDE_PREDICATES:
            candidates = lookup_join(
                candidates,
                matches[-1].select(*group, side),
                [*group, side],
                "left_anti",
            )
        previous_max_size = max_group_size


def unpaired(items: DataFrame, pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the items that do not appear in any pair."""
    matched_ids = pairs.selectExpr(
        *group, "stack(2, false, old, true, new) AS (is_new, id)"
    )
    return items.join(matched_ids, [*group, "is_new", "id"], "left_anti")


def _find_shared_elements(
    items: DataFrame, group: Sequence[str], effort: MatchingLimits
) -> DataFrame:
    """Return each item's ``size`` and the elements ``shared`` with the other side, the ``n_rare`` rare ones first."""
    postings = items.selectExpr(
        *group, "is_new", "id", "size(elements) AS size", "explode(elements) AS element"
    )
    pair_counts = postings.groupBy(*group, "element").agg(
        F.expr("count_if(is_new) * count_if(NOT is_new) AS n_pairs")
    )
    return materialize(
        lookup_join(postings, pair_counts.where("n_pairs > 0"), [*group, "element"])
        .groupBy(*group, "is_new", "id", "size")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(n_pairs, element))).element AS shared"
            ),
            F.expr(f"int(count_if(n_pairs <= {effort.rare_element:d})) AS n_rare"),
        )
    )


def _similar(
    item_sets: DataFrame,
    group: Sequence[str],
    similarity: Similarity,
    prefix_length_sql: str,
) -> DataFrame:
    """Return the similar pairs whose ``shared`` prefixes overlap, with the columns of both sets."""
    prefixes = item_sets.selectExpr(
        *group,
        "is_new",
        "id",
        f"explode(slice(shared, 1, {prefix_length_sql})) AS element",
    )
    old, new = (
        prefixes.where(predicate).selectExpr(*group, "element", f"id AS {side}")
        for side, predicate in SIDE_PREDICATES.items()
    )
    pairs = (
        old.join(new, [*group, "element"]).select(*group, *SIDE_PREDICATES).distinct()
    )
    for side, predicate in SIDE_PREDICATES.items():
        side_cols = (
            f"{name} AS {side}_{name}"
            for name in item_sets.drop(*group, "is_new", "id").columns
        )
        pairs = lookup_join(
            pairs,
            item_sets.where(predicate).selectExpr(*group, f"id AS {side}", *side_cols),
            [*group, side],
        )
    return (
        pairs.withColumn(
            "n_shared", F.expr("size(array_intersect(old_shared, new_shared))")
        )
        .withColumn("similarity", F.expr(similarity.formula))
        .where(
            f"similarity {'>' if similarity.strictly else '>='} {float(similarity.threshold)!r}D"
        )
    )


def _find_dominant_pairs(
    item_sets: DataFrame,
    group: Sequence[str],
    similarity: Similarity,
    order: Sequence[str],
) -> DataFrame:
    """Return pairs that greedy matching is guaranteed to select.

    A competitor with no rare element in common shares at most an item's non-rare elements, so ``rival`` is an upper
    bound on its similarity.
    """
    candidates = _similar(
        item_sets.withColumn("rival", F.expr("(size(shared) - n_rare) / size")),
        group,
        similarity,
        "n_rare",
    )
    candidates = materialize(
        candidates.select(
            *group, *SIDE_PREDICATES, "similarity", "old_rival", "new_rival"
        )
    )
    best_pairs = _filter_mutual_best_pairs(candidates, group, order)
    return best_pairs.where("similarity > greatest(old_rival, new_rival)").drop(
        "old_rival", "new_rival"
    )


def _candidates(
    item_sets: DataFrame, group: Sequence[str], similarity: Similarity
) -> DataFrame:
    """Return the similar pairs that greedy matching could select.

    Family members are matched in id order, so the ranks of two matched items differ by at most the number of members
    that other families can claim from either family. Two families with no other candidates are matched rank for rank.
    """
    family_key = [*group, "is_new", "family"]
    item_sets = item_sets.withColumn("family", F.xxhash64("size", "shared"))
    families = (
        item_sets.groupBy(*family_key, "size", "shared")
        .count()
        .withColumnRenamed("family", "id")
    )
    min_overlap_sql = f"int(ceil(size * {float(similarity.threshold)!r}D - 1e-9))"
    pairs = _similar(
        families,
        group,
        similarity,
        f"greatest(size(shared) - {min_overlap_sql} + 1, 0)",
    )
    pairs = materialize(
        pairs.select(*group, *SIDE_PREDICATES, "similarity", "old_count", "new_count")
    )
    pairs = with_group_aggregates(pairs, [*group, "old"], "sum(new_count) AS old_reach")
    pairs = with_group_aggregates(pairs, [*group, "new"], "sum(old_count) AS new_reach")
    pairs = pairs.withColumnsRenamed(
        {side: f"{side}_family" for side in SIDE_PREDICATES}
    )

    ranked_members = with_running_totals(
        item_sets.selectExpr(*family_key, "id", "1L AS n"), ["n"], family_key, ["id"]
    )
    old, new = (
        ranked_members.where(predicate).selectExpr(
            *group,
            f"family AS {side}_family",
            f"id AS {side}",
            f"n_so_far AS {side}_rank",
        )
        for side, predicate in SIDE_PREDICATES.items()
    )
    min_rank_sql = "greatest(old_rank - (old_reach - new_count), 1)"
    max_rank_sql = "least(old_rank + (new_reach - old_count), new_count)"
    return (
        lookup_join(old, pairs, [*group, "old_family"])
        .where(f"{min_rank_sql} <= {max_rank_sql}")
        .withColumn(
            "new_rank", F.expr(f"explode(sequence({min_rank_sql}, {max_rank_sql}))")
        )
        .join(new, [*group, "new_family", "new_rank"])
        .select(*group, *SIDE_PREDICATES, "similarity")
    )


def _filter_mutual_best_pairs(
    pairs: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    best_pair = F.expr(f"min_by(struct(*), struct({', '.join(order)})) AS first")
    best_per_old, best_per_new = (
        pairs.groupBy(*group, side).agg(best_pair).select("first.*")
        for side in SIDE_PREDICATES
    )
    return best_per_old.join(
        best_per_new.select(*group, *SIDE_PREDICATES),
        [*group, *SIDE_PREDICATES],
        "left_semi",
    )


def _match_greedily(
    candidates: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        matched_old = set()
        matched_new = set()
        for batch in batches:
            selected_indices = []
            for index, (group_key, old_id, new_id) in enumerate(
                batch["keys"].to_pylist()
            ):
                if group_key != current_key:
                    current_key = group_key
                    matched_old = set()
                    matched_new = set()
                if old_id not in matched_old and new_id not in matched_new:
                    matched_old.add(old_id)
                    matched_new.add(new_id)
                    selected_indices.append(index)
            yield batch.drop_columns("keys").take(
                pa.array(selected_indices, pa.int64())
            )

    keys = F.array(
        *(F.to_json(F.struct(*columns)) for columns in (group, ["old"], ["new"]))
    )
    sorted_candidates = candidates.repartition(*group).sortWithinPartitions(
        *group, *map(F.expr, order)
    )
    return sorted_candidates.withColumn("keys", keys).mapInArrow(
        match_partition, candidates.schema
    )
