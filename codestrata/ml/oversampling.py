"""SMOTE (Chawla et al., 2002): oversample minority classes by interpolating between similar issues of a class."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, quoted, union_all
from codestrata.ml.neighbours import SearchConfig, find_nearest_neighbours
from codestrata.operators.columns import feature_columns
from codestrata.operators.running import with_running_totals
from codestrata.operators.statistics import profile_columns
from codestrata.runtime import run_in_parallel, materialize, get_partition_count
from codestrata.schemas import ISSUE_KEY

N_NEIGHBOURS = 5

# Provenance columns and their SQL values for original (non-synthetic) rows.
_PROVENANCE_DEFAULTS = {
    "copy_no": "0",
    "neighbour_project": "string(NULL)",
    "neighbour_key": "string(NULL)",
    "gap": "double(NULL)",
}
_COPIES_PER_BATCH = 1024


def oversample(
    wide_df: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    seed: int = 0,
    search_config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Oversample every class with at least two issues to the majority class size.

    Features are returned as a ``features`` array, and original rows have ``copy_no`` 0. Source issues are chosen
    round-robin in key order, and each synthetic row inherits its source's non-feature columns. Its features are
    interpolated by a uniform random fraction ``gap`` towards one of the source's ``n_neighbours`` nearest same-class
    neighbours, found on min-max scaled features. Random draws depend only on the keys and the ``seed``.
    """
    if n_neighbours < 1:
        raise ValueError(
            f"a synthetic row needs at least one neighbour, got {n_neighbours}"
        )
    feature_cols = feature_columns(wide_df)
    passthrough_cols = [
        quoted(name) for name in wide_df.columns if name not in feature_cols
    ]
    packed_df = wide_df.selectExpr(
        *passthrough_cols,
        f"CAST(array({', '.join(map(quoted, feature_cols))}) AS array<double>) AS features",
    )
    original_df = packed_df.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in _PROVENANCE_DEFAULTS.items())
    )
    class_sizes = dict(
        wide_df.where("class_value IS NOT NULL")
        .groupBy("class_value")
        .count()
        .collect()
    )
    minority_classes = [
        name
        for name, size in class_sizes.items()
        if 1 < size < max(class_sizes.values())
    ]
    if not minority_classes:
        return original_df

    scaled_exprs = [
        f"(features[{feature_cols.index(name)}] - {stats.low!r}D) / {stats.high - stats.low!r}D"
        for name, stats in profile_columns(wide_df, feature_cols).items()
    ]
    minority_df = packed_df.where(
        F.col("class_value").isin(minority_classes)
    ).withColumn("n", F.lit(1))
    minority_df = with_running_totals(
        minority_df, ["n"], ["class_value"], ISSUE_KEY
    ).withColumnRenamed("n_so_far", "id")
    minority_df = materialize(
        minority_df.withColumn(
            "vector", F.expr(f"array({', '.join(scaled_exprs or ['0D'])})")
        )
    )

    def find_class_neighbours(class_name: str) -> DataFrame:
        points_df = minority_df.where(F.col("class_value") == class_name).select(
            "id", "vector"
        )
        return find_nearest_neighbours(
            points_df, n_neighbours, search_config
        ).withColumn("class_value", F.lit(class_name))

    neighbours_df = union_all(
        run_in_parallel(
            wide_df.sparkSession,
            *(partial(find_class_neighbours, name) for name in minority_classes),
        )
    )
    synthetic_df = _generate_synthetic_rows(
        _with_neighbour_features(minority_df, neighbours_df),
        max(class_sizes.values()),
        seed,
    )
    return original_df.union(
        synthetic_df.select(*passthrough_cols, "features", *_PROVENANCE_DEFAULTS)
    )


def _with_neighbour_features(
    minority_df: DataFrame, neighbours_df: DataFrame
) -> DataFrame:
    """Attach the keys and features of each row's neighbours, avoiding a join after the rows are exploded."""
    join_keys = ["class_value", "id"]
    lookup_df = minority_df.selectExpr(
        "class_value",
        "id AS neighbour",
        f"struct({', '.join(ISSUE_KEY)}, features) AS partner",
    )
    pairs_df = neighbours_df.selectExpr(*join_keys, "explode(neighbours) AS neighbour")
    grouped_neighbours = lookup_join(
        pairs_df, lookup_df, ["class_value", "neighbour"]
    ).groupBy(*join_keys)
    return minority_df.join(
        grouped_neighbours.agg(
            F.sort_array(F.collect_list("partner")).alias("partners")
        ),
        join_keys,
    )


def _generate_synthetic_rows(
    minority_df: DataFrame, target_size: int, seed: int
) -> DataFrame:
    """Generate synthetic rows in batches, so that a source row with many copies is spread across tasks."""
    n_missing_expr = f"({target_size:d} - n_in_all)"
    hash_template = f"xxhash64({seed:d}, {', '.join(ISSUE_KEY)}, copy_no, '{{}}')"
    batch_range_expr = (
        f"sequence(copy_no, least(copy_no + {_COPIES_PER_BATCH - 1}, n_copies))"
    )
    return (
        minority_df.withColumn(
            "n_copies",
            F.expr(
                f"int({n_missing_expr} div n_in_all + int(id <= {n_missing_expr} % n_in_all))"
            ),
        )
        .where("n_copies > 0")
        .withColumn(
            "copy_no", F.expr(f"explode(sequence(1, n_copies, {_COPIES_PER_BATCH}))")
        )
        .repartition(get_partition_count(minority_df.sparkSession), "id", "copy_no")
        .withColumn("copy_no", F.expr(f"explode({batch_range_expr})"))
        .withColumn(
            "partner",
            F.expr(
                f"partners[int(pmod({hash_template.format('neighbour')}, size(partners)))]"
            ),
        )
        .withColumn(
            "gap",
            F.expr(f"shiftrightunsigned({hash_template.format('gap')}, 11) / {2**53}D"),
        )
        .withColumn(
            "features",
            F.expr(
                "zip_with(features, partner.features, (own, far) -> own + gap * (far - own))"
            ),
        )
        .selectExpr(
            "*",
            "partner.project_name AS neighbour_project",
            "partner.issue_key AS neighbour_key",
        )
    )
