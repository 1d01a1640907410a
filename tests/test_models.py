"""Tests for effort models: held-out accuracy, data leakage, persistence and insufficient training data."""

import shutil
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from codestrata.ml import models, validation
from codestrata.ml.models import CLASSIFIERS, REGRESSORS, Learner
from codestrata.ml.store import load_model
from codestrata.operators.columns import expand_count_lists
from codestrata.plans import modelling
from codestrata.runtime import run_in_parallel
from codestrata.sources.warehouse import Warehouse
from tests.building import make_df, rows
from tests.comparing import assert_same_rows, run_reference_sql

LABEL_COLUMNS = ["project_name", "issue_key", "class_value"]
PERSISTING_JOBS = (
    modelling.train_effort_classifier,
    modelling.predict_effort,
    modelling.cross_project_classifier,
    modelling.effort_regression,
)


@pytest.fixture(scope="module")
def dataset(small_dir):
    return run_reference_sql("issue_dataset", small_dir)


@pytest.fixture(scope="module")
def outcomes(spark, small_dir):
    """Run each job in its own warehouse and map the job to its (result, warehouse) pair."""
    warehouses = [Warehouse(spark) for _ in PERSISTING_JOBS]
    tasks = (
        partial(job, spark, small_dir, warehouse.path)
        for job, warehouse in zip(PERSISTING_JOBS, warehouses)
    )
    return dict(zip(PERSISTING_JOBS, zip(run_in_parallel(spark, *tasks), warehouses)))


def accuracy_gain_over_baseline(confusion_counts: Counter) -> float:
    n_correct = sum(
        n for (actual, predicted), n in confusion_counts.items() if actual == predicted
    )
    n_majority = max(
        Counter(actual for actual, _ in confusion_counts.elements()).values()
    )
    return (n_correct - n_majority) / confusion_counts.total()


def test_five_class_model_beats_baseline_and_does_not_replace_default_model(
    spark, small_dir, warehouse_dir, outcomes
):
    warehouse = Warehouse(spark, warehouse_dir)
    trained_warehouse = outcomes[modelling.train_effort_classifier][1]
    shutil.copytree(trained_warehouse.model_path, warehouse.model_path)
    score = partial(modelling.score_issues, spark, small_dir)
    train = partial(
        modelling.train_effort_classifier, n_folds=3, outliers="none", n_classes=5
    )
    training_tasks = (
        partial(job, spark, small_dir, warehouse_dir)
        for job in (train, modelling.predict_effort)
    )
    scores_before_df, predictions_df, _ = run_in_parallel(
        spark, partial(score, trained_warehouse.model_path), *training_tasks
    )
    assert (
        accuracy_gain_over_baseline(
            Counter(rows(predictions_df, "class_value", "predicted_class"))
        )
        >= 0.05
    )
    assert warehouse["classifier_confusion"].count() == 25

    scoring_tasks = partial(score, warehouse_dir=warehouse_dir), partial(
        score, warehouse.model_path, with_probabilities=True
    )
    scores_after_df, five_class_df = run_in_parallel(spark, *scoring_tasks)
    assert_same_rows(scores_after_df, scores_before_df)
    assert rows(five_class_df.dropna(), *LABEL_COLUMNS) == rows(
        predictions_df, *LABEL_COLUMNS
    )
    assert all(
        len(class_probs) == 5 and prob == max(class_probs)
        for prob, class_probs in rows(five_class_df, "probability", "probabilities")
    )


def test_classifier_generalizes_to_unseen_projects(outcomes):
    predictions_df, warehouse = outcomes[modelling.cross_project_classifier]
    folds = rows(predictions_df.select("project_name", "fold").distinct())
    assert [fold for _, fold in folds] == [i % 5 for i in range(len(folds))]
    assert (
        accuracy_gain_over_baseline(
            Counter(rows(predictions_df, "class_value", "predicted_class"))
        )
        >= 0.05
    )
    assert warehouse["cross_project_accuracy"].count() == len(folds)


def examples(spark, values):
    df = make_df(
        spark, "class_value string, time_spent bigint, fold int, x double", values
    )
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(df)


def test_held_out_fold_does_not_leak_into_training(spark):
    one_class_per_fold = [
        (label, 0, fold, float(fold)) for fold, label in enumerate(models.CLASSES)
    ] * 20
    predictions_df = validation.predict_classes_out_of_fold(
        examples(spark, one_class_per_fold), Learner(CLASSIFIERS, "decision_tree")
    )
    assert predictions_df.count() == 60
    assert predictions_df.where("class_value = predicted_class").isEmpty()


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_single_row_or_constant_features_yield_valid_classes(spark, name):
    learner = Learner(CLASSIFIERS, name)
    single_prediction_df = validation.predict_classes_out_of_fold(
        examples(spark, [("Low", 0, 3, 1.0)]), learner
    )
    assert rows(single_prediction_df, "predicted_class") == [("Medium",)]
    constant_features_df = examples(
        spark, [("Low", 0, 0, 1.0), ("High", 0, 1, 1.0), ("High", 0, 2, 1.0)]
    )
    assert {
        *rows(
            validation.predict_classes_out_of_fold(constant_features_df, learner),
            "predicted_class",
        )
    } <= {("Low",), ("High",)}


@pytest.mark.parametrize("name", REGRESSORS)
def test_predicted_times_are_finite_and_non_negative(spark, name):
    extreme_values_df = examples(
        spark,
        [("", -600, 0, 0.0), ("", 10**15, 0, 0.001), ("", 1, 1, 1e6), ("", 2, 1, 1e6)],
    )
    learner = Learner(
        REGRESSORS, name, {"maxIter": 2} if name == "gradient_boosting" else None
    )
    assert all(
        0 <= time < float("inf")
        for (time,) in rows(
            validation.predict_times_out_of_fold(extreme_values_df, learner),
            "predicted_time",
        )
    )


@pytest.mark.parametrize(
    ("name", "options"), [("crystal_ball", None), ("decision_tree", {"numTrees": 3})]
)
def test_unknown_models_and_options_are_rejected(spark, name, options):
    with pytest.raises(ValueError):
        Learner(CLASSIFIERS, name, options)
