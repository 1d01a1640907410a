"""Tests for quantiles, outlier removal, discretization, column reshaping, feature filters and feature statistics."""

import random
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest

from codestrata import vocabulary
from codestrata.ml import filters
from codestrata.operators import columns, discretize, outliers, statistics
from codestrata.operators.quantiles import (
    compute_group_quantiles,
    compute_global_quantiles,
)
from codestrata.plans import issues
from tests.building import make_df, rows
from tests.comparing import assert_same_rows, run_reference_sql

SAMPLE_VALUES = [10, 15, 20, 30, 50, 70, 100]


def make_samples_df(spark, data_type="bigint", **groups):
    return make_df(
        spark,
        f"g string, x {data_type}",
        [(name, x) for name, values in groups.items() for x in values],
    )


def class_initials_by_group(classified_df) -> dict[str, str]:
    """Return the initials of each group's class labels, ordered by value, with a dash for null labels."""
    initials = {}
    for group, _, label in rows(classified_df, "g", "x", "class_value"):
        initials[group] = initials.get(group, "") + (label or "-")[0]
    return initials


def test_quantiles_match_numpy_for_any_scale(spark):
    rng = random.Random(7)
    groups = {
        "one": [3.0],
        "ties": [float(rng.randrange(4)) for _ in range(61)],
        "close": [1e9 + rng.random() for _ in range(100)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 200) for _ in range(500)],
    }
    probabilities = [
        Fraction(0),
        Fraction(1, 3),
        Fraction(1, 2),
        Fraction(19, 20),
        Fraction(1),
    ]
    df = make_samples_df(
        spark,
        "double",
        **{name: [*xs, None, float("nan")] for name, xs in groups.items()},
    )
    expected = {
        name: pytest.approx(np.quantile(xs, list(map(float, probabilities))), 1e-12)
        for name, xs in groups.items()
    }
    assert (
        dict(
            rows(
                compute_group_quantiles(df, "x", probabilities, ["g"]),
                "g",
                "quantiles.value",
            )
        )
        == expected
    )
    for name in groups:
        global_quantiles = compute_global_quantiles(
            df.where(f"g = '{name}'"), "x", probabilities
        )
        assert df.select(global_quantiles["value"]).first()[0] == expected[name]


def test_global_quantiles_preserve_large_integer_precision(spark):
    df = make_samples_df(spark, huge=[2**62 + i for i in range(5)])
    assert df.select(
        compute_global_quantiles(df, "x", [Fraction(1, 2)])["lower"]
    ).first()[0] == [2**62 + 2]
    assert rows(outliers.trim_quantile(df.limit(0), "x")) == []


def test_outlier_thresholds_are_exclusive_and_drop_constant_groups(spark):
    df = make_samples_df(
        spark, seven=SAMPLE_VALUES, constant=[5, 5], on_edge=[9, 10], negative=[-10, -5]
    )
    trimmed_rows = rows(outliers.trim_near_max(df, "x", ["g"]))
    assert trimmed_rows == [("negative", -10, -4.5), ("negative", -5, -4.5)] + [
        ("seven", x, 90) for x in SAMPLE_VALUES[:-1]
    ]
    assert rows(
        outliers.trim_quantile(df.where("g IN ('seven', 'constant')"), "x", ["g"])
    ) == [("seven", x, 91) for x in SAMPLE_VALUES[:-1]]
    assert outliers.remove_outliers(df, "x", None) is df


def test_values_on_bin_edge_fall_in_lower_class(spark):
    df = make_samples_df(
        spark,
        seven=[*SAMPLE_VALUES, None],
        tied=[1, 1, 1, 1, 9],
        constant=[4, 4],
        two=[1, 2],
    )
    equal_frequency_df = discretize.discretize(df, "x", 3, "frequency", ["g"])
    assert class_initials_by_group(equal_frequency_df) == {
        "seven": "-LLLMMHH",
        "tied": "MMMMM",
        "constant": "MM",
        "two": "LH",
    }
    equal_width_df = discretize.discretize(df, "x", 3, "width", ["g"])
    assert class_initials_by_group(equal_width_df) == {
        "seven": "-LLLLMMH",
        "tied": "LLLLH",
        "constant": "MM",
        "two": "LH",
    }


@pytest.mark.parametrize(
    ("method", "expected"),
    [("frequency", "LLMMHH"), ("width", "LLLLMH"), ("kmeans", "LLLLMH")],
)
def test_all_rows_are_pooled_without_group_columns(spark, method, expected):
    trimmed_df = outliers.remove_outliers(
        make_samples_df(spark, odd=SAMPLE_VALUES[1::2], even=SAMPLE_VALUES[::2]), "x"
    )
    classified_df = discretize.discretize(trimmed_df, "x", 3, method)
    assert classified_df.columns == ["g", "x", "class_value"]
    assert (
        "".join(label[0] for _, label in rows(classified_df, "x", "class_value"))
        == expected
    )


def within_cluster_sum_of_squares(clusters) -> float:
    return sum(np.var(cluster) * len(cluster) for cluster in clusters)


@pytest.mark.parametrize("n_classes", [3, 5])
def test_kmeans_matches_brute_force_optimum(spark, n_classes):
    rng = random.Random(8)
    values = sorted(600 * int(rng.lognormvariate(1.5, 0.8)) for _ in range(150))
    candidate_splits = [i for i in range(1, len(values)) if values[i] != values[i - 1]]
    min_wcss = min(
        within_cluster_sum_of_squares(np.split(np.array(values), splits))
        for splits in combinations(candidate_splits, n_classes - 1)
    )
    assignments = rows(
        discretize.discretize_by_kmeans(
            make_samples_df(spark, all=values).repartition(3), "x", n_classes
        ),
        "x",
        "class_value",
    )
    clusters = [
        [x for x, label in assignments if label == name]
        for name in vocabulary.CLASS_LABELS[n_classes]
    ]
    assert sum(clusters, []) == values
    assert within_cluster_sum_of_squares(clusters) == pytest.approx(min_wcss)


def test_kmeans_assigns_nearest_centroid_despite_extreme_outlier(spark):
    rng = random.Random(9)
    values = [
        int(rng.gauss(mean, 400)) for mean in (2000, 7000) for _ in range(1500)
    ] + [10**12]
    assignments = rows(
        discretize.discretize_by_kmeans(make_samples_df(spark, all=values), "x"),
        "x",
        "centre",
    )
    centroids = {centroid for _, centroid in assignments}
    assert len(centroids) == 3
    assert all(
        abs(x - centroid) == min(abs(x - other) for other in centroids)
        for x, centroid in assignments
    )
    assert all(
        centroid
        == pytest.approx(
            np.mean([x for x, assigned in assignments if assigned == centroid])
        )
        for centroid in centroids
    )


def test_kmeans_job_classifies_exactly_the_trimmed_rows(spark, small_dir):
    classified_df = issues.discretize_kmeans(spark, small_dir)
    passthrough_columns = ["project_name", "issue_key", "time_spent"]
    assert_same_rows(
        classified_df.select(passthrough_columns),
        run_reference_sql("trim_p95", small_dir).select(passthrough_columns),
    )
    ordered_labels = [
        label for _, label in rows(classified_df, "time_spent", "class_value")
    ]
    assert [label for label, _ in groupby(ordered_labels)] == ["Low", "Medium", "High"]


def test_kmeans_falls_back_to_medium_with_too_few_distinct_values(spark):
    classified_df = discretize.discretize_by_kmeans(
        make_samples_df(spark, all=[1, 1, 7]), "x"
    )
    assert rows(classified_df, "class_value", "centre") == [("Medium", 3.0)] * 3
    assert rows(discretize.discretize_by_kmeans(make_samples_df(spark), "x")) == []


@pytest.mark.parametrize(
    "call",
    [
        lambda df: discretize.discretize(df, "x", 4, "frequency"),
        lambda df: discretize.discretize(df, "x", 2, "width"),
        lambda df: discretize.discretize(df, "x", 4, "kmeans"),
        lambda df: discretize.discretize(df, "x", 3, "kmeans", ["g"]),
        lambda df: discretize.discretize(df, "x", 3, "other"),
        lambda df: outliers.remove_outliers(df, "x", "other"),
        lambda df: columns.restrict_features(df, [], "other"),
        lambda df: filters.create_filter("other"),
        lambda df: filters.create_filter("min_max", {"other": 1}),
    ],
)
def test_invalid_arguments_are_rejected(spark, call):
    with pytest.raises(ValueError):
        call(make_samples_df(spark))


def test_vocabularies_have_expected_sizes():
    names = (
        "REFACTORING_TYPES",
        "ARCHITECTURAL_REFACTORINGS",
        "SMELL_TYPES",
        "FEATURES",
        "SELECTED_FEATURES",
    )
    assert [len(set(getattr(vocabulary, name))) for name in names] == [
        75,
        18,
        38,
        124,
        66,
    ]


def test_align_to_vocabularies_renames_pads_and_orders_columns(spark):
    wide_df = make_df(spark, "a int, b string, c int", [(6, "x", None)]).toDF(
        "Rename Method", "Other.Name", "long_method"
    )
    aligned_df = columns.align_to_vocabularies(
        wide_df,
        [["rename_method", "move_class"], ["long_method", "hub-like"]],
        sort=True,
    )
    assert aligned_df.columns == [
        "Other.Name",
        "move_class",
        "rename_method",
        "hub-like",
        "long_method",
    ]
    assert rows(aligned_df) == [("x", 0.0, 6.0, 0.0, 0.0)]


def test_pivot_uses_lexicographically_first_spelling_for_unknown_labels(spark):
    labels = [
        "Move Class",
        "move_class",
        "odd `1.0`'s\\",
        "Odd `1.0`'s\\",
        "Zed",
        "ID",
        "",
        None,
    ]
    labels_df = make_df(
        spark, "id int, label string", [(1, label) for label in labels] + [(2, None)]
    )
    pivoted_df = columns.pivot_labels(
        labels_df, ["id"], "label", ["move_class", "unused"]
    )
    assert pivoted_df.columns == [
        "id",
        "ID_count",
        "Odd `1.0`'s\\",
        "Zed",
        "move_class",
        "unused",
    ]
    assert rows(pivoted_df) == [(1, 1, 2, 1, 2, 0), (2, 0, 0, 0, 0, 0)]


@pytest.fixture
def wide(spark):
    schema = "class_value string, time_spent bigint, n_commits double, pkg_loc double, move_class double, pkg_cc double"
    return make_df(
        spark,
        schema,
        [("Low", 1, -2, 7, 0, 5), ("Low", 2, 0, 7, 0, 1), ("High", 9, 2, 7, 1, 3)],
    )


@pytest.mark.parametrize(
    ("name", "options", "expected"),
    [
        ("min_max", None, {"n_commits": 0, "pkg_loc": 0, "move_class": 0, "pkg_cc": 1}),
        (
            "min_max",
            {"low": -1},
            {"n_commits": -1, "pkg_loc": -1, "move_class": -1, "pkg_cc": 1},
        ),
        (
            "z_score",
            None,
            {"n_commits": -1, "pkg_loc": 0, "move_class": -(3**-0.5), "pkg_cc": 1},
        ),
        (
            "logarithm",
            None,
            {
                "n_commits": -np.log(3),
                "pkg_loc": np.log(8),
                "move_class": 0,
                "pkg_cc": np.log(6),
            },
        ),
        ("drop_constant", None, {"n_commits": -2, "move_class": 0, "pkg_cc": 5}),
        ("select_best", {"n_features": 1}, {"n_commits": -2}),
    ],
)
def test_filters_modify_only_feature_columns(wide, name, options, expected):
    first_row = (
        filters.create_filter(name, options)(wide)
        .where("time_spent = 1")
        .first()
        .asDict()
    )
    assert first_row == pytest.approx(
        {"class_value": "Low", "time_spent": 1} | expected
    )


def test_anova_ranks_features_with_zero_within_class_variance_last(wide):
    ranking_df = statistics.rank_by_anova(
        wide, columns.feature_columns(wide), "class_value"
    )
    assert rows(ranking_df) == [
        ("move_class", None, 3),
        ("n_commits", 3.0, 1),
        ("pkg_cc", 0.0, 2),
        ("pkg_loc", None, 4),
    ]


def test_spearman_uses_average_rank_for_ties(wide):
    spearman_by_feature = dict(
        rows(
            statistics.compute_correlations(
                wide, columns.feature_columns(wide), "time_spent"
            ),
            "feature",
            "spearman",
        )
    )
    assert spearman_by_feature == pytest.approx(
        {"n_commits": 1, "pkg_loc": None, "move_class": 0.75**0.5, "pkg_cc": -0.5}
    )
