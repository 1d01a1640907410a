"""Test supervised filters and curves against sequential reference implementations. Issues built here are synthetic."""

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from math import log2, sqrt

import numpy as np
import pyarrow as pa
import pytest

from codestrata.ml import (
    curves,
    entropy,
    filters,
    models,
    oversampling,
    subsets,
    validation,
)
from codestrata.ml.models import CLASSES, CLASSIFIERS, Learner
from codestrata.ml.neighbours import SearchConfig, find_nearest_neighbours
from codestrata.ml.store import load_model, save_model
from codestrata.operators.columns import align_to_vocabularies, expand_count_lists
from codestrata.plans import filtering, modelling
from codestrata.plans.dataset import issue_dataset
from codestrata.runtime import materialize
from codestrata.schemas import ISSUE_KEY
from codestrata.sources.warehouse import Warehouse
from codestrata.vocabulary import FEATURES
from tests.building import make_df, rows


@pytest.fixture(scope="module")
def sample(spark, small_dir) -> dict[str, list]:
    return expand_count_lists(issue_dataset(spark, small_dir)).toArrow().to_pydict()


@pytest.fixture(scope="module")
def invented() -> dict[str, list]:
    """Return a synthetic dataset with imbalanced classes.

    It has two noisy predictors, a scaled copy of one, a non-monotonic predictor, pure noise and a constant.
    """
    rng = random.Random(0)
    levels = rng.choices(range(3), [6, 3, 1], k=600)
    noisy_values = [round(level + rng.gauss(0, 0.5), 1) for level in levels]
    return {
        "project_name": ["ab"] * len(levels),
        "issue_key": [f"AB-{i}" for i in range(len(levels))],
        "class_value": [CLASSES[level] for level in levels],
        "pkg_loc": noisy_values,
        "pkg_tokens": [7 * value for value in noisy_values],
        "hub-like_modularization": [-level + rng.gauss(0, 0.6) for level in levels],
        "pkg_cc": [
            2 * rng.randrange(5) + (level and rng.random() < 0.8) + rng.random() * 1e-8
            for level in levels
        ],
        "n_commits": [rng.random() for _ in levels],
        "pkg_files": [3.0] * len(levels),
    }


def bits(counts: Counter) -> float:
    return -sum(n / counts.total() * log2(n / counts.total()) for n in counts.values())


def reference_cut_points(values: list[float], labels: list[str]) -> list[float]:
    pairs = sorted(zip((round(value, 6) for value in values), labels))
    totals = Counter(labels)
    left_counts = Counter()
    candidates = []
    for (value, label), (next_value, _) in pairwise(pairs):
        left_counts = left_counts + Counter([label])
        if value < next_value:
            sides = left_counts, totals - left_counts
            gain = bits(totals) - sum(
                side.total() * bits(side) for side in sides
            ) / len(pairs)
            candidates.append((gain, (value + next_value) / 2, sides))
    if not candidates:
        return []
    best_gain = max(gain for gain, *_ in candidates)
    gain, cut, sides = next(
        candidate for candidate in candidates if candidate[0] >= best_gain - 1e-9
    )
    mdl_delta = (
        log2(3 ** len(totals) - 2)
        - len(totals) * bits(totals)
        + sum(len(side) * bits(side) for side in sides)
    )
    if gain <= (log2(len(pairs) - 1) + mdl_delta) / len(pairs):
        return []
    lower = pairs[: sides[0].total()]
    upper = pairs[sides[0].total() :]
    return [
        *reference_cut_points(*zip(*lower)),
        cut,
        *reference_cut_points(*zip(*upper)),
    ]


def reference_discretization(dataset: dict[str, list]) -> tuple[dict, dict]:
    cuts = {
        name: reference_cut_points(dataset[name], dataset["class_value"])
        for name in dataset
        if name in FEATURES
    }
    return cuts, {
        name: [bisect_left(cuts[name], round(value, 6)) + 1 for value in dataset[name]]
        for name in cuts
    }


def reference_feature_selection(dataset: dict[str, list]) -> tuple[dict, dict]:
    bins = reference_discretization(dataset)[1]

    def symmetric_uncertainty(x: list, y: list) -> float:
        h_x, h_y = bits(Counter(x)), bits(Counter(y))
        return (
            2 * (h_x + h_y - bits(Counter(zip(x, y)))) / (h_x + h_y)
            if h_x and h_y
            else 0.0
        )

    def compute_merit(names: list[str]) -> float:
        redundancy = sum(
            symmetric_uncertainty(bins[a], bins[b]) for a, b in combinations(names, 2)
        )
        return sum(relevance[name] for name in names) / sqrt(
            len(names) + 2 * redundancy
        )

    relevance = {
        name: symmetric_uncertainty(x, dataset["class_value"])
        for name, x in bins.items()
    }
    selected = {}
    while True:
        candidates = (
            name
            for name in bins
            if all(
                symmetric_uncertainty(bins[name], bins[s]) <= 1 - 1e-9 for s in selected
            )
        )
        merits = {name: compute_merit([*selected, name]) for name in candidates}
        best_merit = max(merits.values(), default=0)
        if best_merit <= max(selected.values(), default=0) + 1e-9:
            return relevance, selected
        best_feature = min(name for name in merits if merits[name] >= best_merit - 1e-9)
        selected[best_feature] = merits[best_feature]


def test_discretization_matches_reference(spark, small_dir, warehouse_dir, sample):
    cuts, bins = reference_discretization(sample)
    counts = Counter(
        (name, *pair)
        for name in bins
        for pair in zip(bins[name], sample["class_value"])
    )
    expected = [
        (name, bin_no, *bounds, *(counts[name, bin_no, label] for label in CLASSES))
        for name in FEATURES
        for bin_no, bounds in enumerate(pairwise([None, *cuts[name], None]), 1)
    ]
    assert len(expected) > len(FEATURES)
    assert rows(
        filtering.discretize_features(spark, small_dir, warehouse_dir)
    ) == sorted(expected)
    stored_df = Warehouse(spark, warehouse_dir)["discretized_issue_dataset"]
    assert rows(stored_df) == sorted(
        zip(*((sample | bins)[name] for name in stored_df.columns))
    )


def test_feature_selection_matches_reference(spark, small_dir, warehouse_dir, sample):
    relevance, selected = reference_feature_selection(sample)
    result_df = filtering.select_feature_subset(spark, small_dir, warehouse_dir)
    assert dict(rows(result_df, "feature", "relevance")) == pytest.approx(
        relevance, abs=1e-10
    )
    _, names, merits = zip(*rows(result_df.dropna(), "pick_no", "feature", "merit"))
    assert list(names) == list(selected) and list(merits) == pytest.approx(
        list(selected.values()), abs=1e-10
    )
    stored_df = Warehouse(spark, warehouse_dir)["reduced_issue_dataset"]
    assert set(stored_df.columns) == {*ISSUE_KEY, "class_value", *selected}
    assert rows(stored_df) == sorted(zip(*(sample[name] for name in stored_df.columns)))


def test_finds_recursive_cut_points_and_excludes_redundant_feature(spark, invented):
    wide_df = spark.createDataFrame(pa.table(invented))
    cuts = entropy.collect_cut_points(
        entropy.compute_entropy_bins(wide_df, wide_df.columns[3:], CLASSES)
    )
    assert cuts == {
        name: points
        for name, points in reference_discretization(invented)[0].items()
        if points
    }
    assert max(map(len, cuts.values())) > 3 and "n_commits" not in cuts
    selected = subsets.select_subset(wide_df, cuts).picks
    assert list(selected) == list(reference_feature_selection(invented)[1])
    assert len(selected) > 1 and "pkg_loc" in selected and "pkg_tokens" not in selected


@pytest.mark.parametrize(
    "search, least_recall",
    [(SearchConfig(), 1), (SearchConfig(cell_rows=40, max_cells=25), 0.95)],
)
def test_nearest_neighbour_recall_against_brute_force(spark, search, least_recall):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [
            rng.normal(size=(1200, 12)) + rng.integers(0, 4, (1200, 1)),
            np.zeros((600, 12)),
        ]
    )
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": vectors.tolist()})
    )
    actual = rows(find_nearest_neighbours(materialize(points_df), 5, search))
    hits = []
    for point_id, neighbours in actual:
        distances = np.linalg.norm(vectors - vectors[point_id], axis=1)
        assert len(set(neighbours) - {point_id}) == 5
        hits += list(distances[neighbours] <= np.sort(distances)[5] + 1e-9)
    assert (
        len(actual) == len(vectors)
        and np.mean(hits[:6000]) >= least_recall
        and all(hits[6000:])
    )
    assert (
        rows(find_nearest_neighbours(materialize(points_df.repartition(3)), 5, search))
        == actual
    )


def test_oversampling_balances_classes_by_interpolating_neighbours(
    spark, small_dir, warehouse_dir, sample
):
    actual = rows(filtering.rebalance_classes(spark, small_dir, warehouse_dir))
    issues = {row[:2]: (row[3], np.array(row[-1])) for row in actual if row[2] == 0}
    assert [(*key, *vec) for key, (_, vec) in issues.items()] == sorted(
        zip(*map(sample.get, [*ISSUE_KEY, *FEATURES]))
    )
    class_sizes = Counter(label for label, _ in issues.values())
    assert len(set(class_sizes.values())) == 3 and set(
        Counter(row[3] for row in actual).values()
    ) == {max(class_sizes.values())}

    ranges = np.maximum(np.ptp([vec for _, vec in issues.values()], axis=0), 1e-300)
    synthetic_rows = [row for row in actual if row[2]]
    seed_counts_by_class = defaultdict(Counter)
    for (
        *key,
        _,
        label,
        neighbour_project,
        neighbour_key,
        gap,
        features,
    ) in synthetic_rows:
        (_, seed), (neighbour_label, neighbour) = (
            issues[tuple(key)],
            issues[neighbour_project, neighbour_key],
        )
        distances = np.linalg.norm(
            (np.array([v for c, v in issues.values() if c == label]) - seed) / ranges,
            axis=1,
        )
        assert neighbour_label == label and [neighbour_project, neighbour_key] != key
        assert (
            np.linalg.norm((neighbour - seed) / ranges) <= np.sort(distances)[5] + 1e-9
        )
        assert np.allclose(features, seed + gap * (neighbour - seed))
        seed_counts_by_class[label][tuple(key)] += 1
    for counts in seed_counts_by_class.values():
        assert (
            list(counts.values()) == sorted(counts.values(), reverse=True)
            and np.ptp(list(counts.values())) <= 1
        )
    assert np.quantile(
        [row[6] for row in synthetic_rows], [0.1, 0.5, 0.9]
    ) == pytest.approx([0.1, 0.5, 0.9], abs=0.08)
    assert set(FEATURES) < set(
        Warehouse(spark, warehouse_dir)["rebalanced_issue_dataset"].columns
    )


def test_oversampling_skips_singleton_class_and_balances_two_row_class(spark):
    labels = ["High", "Medium", "Medium", *["Low"] * 2501]
    records = [("ab", f"AB-{i}", label, float(i)) for i, label in enumerate(labels)]
    wide_df = make_df(
        spark,
        "project_name string, issue_key string, class_value string, pkg_loc double",
        records,
    )
    actual = rows(
        oversampling.oversample(wide_df).where("copy_no > 0"),
        "issue_key",
        "copy_no",
        "features",
    )
    assert [row[:2] for row in actual] == [
        (f"AB-{seed}", copy_no) for seed in (1, 2) for copy_no in range(1, 1252 - seed)
    ]
    assert all(1 <= value <= 2 for *_, (value,) in actual)


def assert_auc_metrics(
    scored: list[tuple], roc_auc: float | None, pr_auc: float | None
) -> None:
    """Check one class's ROC AUC and PR AUC against a pairwise computation over (is_positive, probability) rows."""
    positives, negatives = (
        [score for is_positive, score in scored if is_positive == flag]
        for flag in (True, False)
    )
    if not positives or not negatives:
        assert (roc_auc, pr_auc) == (None, None)
        return
    precisions = [
        sum(p >= cutoff for p in positives) / sum(p >= cutoff for _, p in scored)
        for cutoff in positives
    ]
    assert roc_auc == pytest.approx(
        np.mean([(a > b) + (a == b) / 2 for a, b in product(positives, negatives)])
    )
    assert pr_auc == pytest.approx(np.mean(precisions))


def test_auc_matches_pairwise_reference_with_ties(spark):
    rng = random.Random(0)
    records = [
        (target, rng.choice("ab"), rng.randrange(40) / 40)
        for target in "abc"
        for _ in range(300)
    ]
    records += [("d", "d", 0.5), ("d", "d", 1.0)]
    scored_df = make_df(
        spark, "target_class string, class_value string, probability double", records
    )
    curves_df = curves.compute_threshold_curves(scored_df)
    assert (
        "SinglePartition"
        not in curves_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = rows(curves.compute_auc(curves_df))
    assert [row[0] for row in actual] == list("abcd")
    for target, *aucs in actual:
        assert_auc_metrics(
            [
                (label == target, score)
                for row_target, label, score in records
                if row_target == target
            ],
            *aucs,
        )


def test_held_out_probabilities_rank_sample_issues(
    spark, small_dir, warehouse_dir, sample
):
    result_df = modelling.evaluate_probabilities(spark, small_dir, warehouse_dir)
    probability_sums = [
        total for *_, total in rows(result_df.groupBy(*ISSUE_KEY).sum("probability"))
    ]
    assert probability_sums == pytest.approx([1] * len(sample["issue_key"]))
    for target in CLASSES:
        target_rows = result_df.where(f"target_class = '{target}'").collect()
        scored = [(row.class_value == target, row.probability) for row in target_rows]
        [aucs] = {(row.roc_area, row.pr_area) for row in target_rows}
        assert_auc_metrics(scored, *aucs)
        assert target == "Medium" or aucs[0] > 0.7
        for row in target_rows:
            cumulative_counts = Counter(
                is_positive for is_positive, score in scored if score >= row.probability
            )
            assert (row.n_true, row.n_false) == (
                cumulative_counts[True],
                cumulative_counts[False],
            )
    assert {"classifier_curves", "classifier_curve_areas"} <= set(
        Warehouse(spark, warehouse_dir).table_names()
    )


def make_df_with_folds(spark, columns: dict[str, list]):
    wide_df = align_to_vocabularies(
        spark.createDataFrame(pa.table(columns)), [FEATURES]
    )
    return materialize(models.pack_count_lists(validation.with_issue_folds(wide_df, 2)))


def test_filters_are_fitted_on_training_folds_only(spark, invented, monkeypatch):
    fit_calls, original_fit = [], filters.Filter.fit

    def spy_fit(self, training):
        fit_calls.append((self.name, *rows(training.select("fold").distinct())))
        return original_fit(self, training)

    monkeypatch.setattr(filters.Filter, "fit", spy_fit)
    stages = filters.create_filters(
        ["select_subset", "rebalance", "discretize"], {"rebalance": {"n_neighbours": 3}}
    )
    learner = Learner(CLASSIFIERS, "logistic_regression")
    predictions = validation.cross_validate(
        make_df_with_folds(spark, invented), learner, filters=stages
    ).collect()
    assert sorted(fit_calls) == sorted(
        (stage.name, (fold,)) for stage in stages for fold in (0, 1)
    )
    assert sorted(row.issue_key for row in predictions) == sorted(invented["issue_key"])
    assert (
        np.mean([row.predicted_class == row.class_value for row in predictions]) > 0.75
    )


def test_saved_model_restores_filters_and_predicts_probabilities(
    spark, invented, tmp_path
):
    df = make_df_with_folds(spark, invented)
    options = {"select_best": {"n_features": 3}, "min_max": {"low": -9}}
    stages = filters.create_filters(list(options), options)
    model = models.train_classifier(
        df, Learner(CLASSIFIERS, "decision_tree"), filters=stages
    )
    save_model(spark, model, str(tmp_path))
    predictions = models.classify(
        df, load_model(spark, str(tmp_path)), with_probabilities=True
    ).collect()
    assert sorted(row.pkg_loc for row in predictions) == sorted(invented["pkg_loc"])
    assert (
        np.mean([row.predicted_class == row.class_value for row in predictions]) > 0.8
    )
    assert all(
        row.probability == row.probabilities[CLASSES.index(row.predicted_class)]
        for row in predictions
    )


def test_probabilities_with_empty_or_single_class_training_set(spark, invented):
    learner = Learner(CLASSIFIERS, "logistic_regression")
    df = make_df_with_folds(spark, invented)
    for predicate, expected in {
        "fold = 0": [1 / 3] * 3,
        "class_value = 'High'": [0, 0, 1],
    }.items():
        result_df = validation.cross_validate(df.where(predicate), learner)
        assert rows(result_df.select("probabilities").distinct()) == [(expected,)]
