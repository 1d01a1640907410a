"""Match Java classes, interfaces and enums before and after a commit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.operators import matching
from codestrata.operators.matching import SIDE_PREDICATES
from codestrata.runtime import repartition_by_size, materialize
from codestrata.schemas import CHANGE_KEY, COMMIT_KEY

TYPE_SIMILARITY = matching.Similarity(matching.OVERLAP_RATIO_SQL, 0.5, strictly=True)
ELEMENTS_PER_TASK = 2**20

_FILE_PARTITION = f"PARTITION BY {', '.join(CHANGE_KEY)}"
_ELEMENTS = """array_union(
    statements, transform(concat(array(type.type_name), method_names, type.attributes), name -> xxhash64(name)))"""


def type_pairs(types: DataFrame) -> DataFrame:
    """Pair the ``old`` and ``new`` version of each type in a commit's files. One side is null if added or removed.

    ``types`` comes from :meth:`MethodPairs.types`, and each type gets an ``id`` made of its file and type number.
    Within a revision, types are matched by name in source order, and the old and new types named after their file
    match each other. The rest are matched across the commit, most similar first, if more than half of their names and
    statements overlap.
    """
    type_features = types.selectExpr(
        "*", "struct(file_no, type.type_no) AS id"
    ).selectExpr(
        *CHANGE_KEY,
        "is_new",
        "stem",
        f"{_ELEMENTS} AS elements",
        "struct(id, path, method_names, type.*) AS type",
    )
    name_pairs = materialize(
        _pair_by_name(
            repartition_by_size(
                type_features, CHANGE_KEY, "size(elements)", ELEMENTS_PER_TASK
            )
        )
    )
    unmatched_df = name_pairs.where("old IS NULL OR new IS NULL").selectExpr(
        *COMMIT_KEY,
        "old IS NULL AS is_new",
        "coalesce(old.id, new.id) AS id",
        "coalesce(old, new) AS type",
        "elements",
    )
    pairs = matching.pair_by_similarity(unmatched_df, COMMIT_KEY, TYPE_SIMILARITY).drop(
        "similarity"
    )
    for side, predicate in SIDE_PREDICATES.items():
        side_df = unmatched_df.where(predicate).selectExpr(
            *COMMIT_KEY, f"id AS {side}", "type"
        )
        pairs = (
            pairs.join(side_df, [*COMMIT_KEY, side], "full")
            .drop(side)
            .withColumnRenamed("type", side)
        )
    return materialize(pairs).unionByName(
        name_pairs.where("old IS NOT NULL AND new IS NOT NULL").drop("elements")
    )


def _pair_by_name(types: DataFrame) -> DataFrame:
    """Match ``old`` and ``new`` types by name within each revision. Only unmatched types keep their ``elements``."""
    name_window = f"OVER ({_FILE_PARTITION}, type.type_name)"
    is_renamed_with_file = f"type.type_name <=> stem AND min(is_new) {name_window} = max(is_new) {name_window}"
    return (
        types.selectExpr("*", f"IF({is_renamed_with_file}, '', type.type_name) AS key")
        .selectExpr(
            "*",
            f"row_number() OVER ({_FILE_PARTITION}, key, is_new ORDER BY type.id) AS rank",
        )
        .groupBy(*CHANGE_KEY, "key", "rank")
        .agg(
            *(
                F.expr(f"first(IF({predicate}, type, NULL), true) AS {side}")
                for side, predicate in SIDE_PREDICATES.items()
            ),
            F.expr("IF(count(*) = 1, first(elements), NULL) AS elements"),
        )
        .select(*COMMIT_KEY, *SIDE_PREDICATES, "elements")
    )
