"""Cross-validation that retains every out-of-fold prediction, and evaluation metrics computed from them.

MLlib's ``CrossValidator`` only reports an averaged score, which is not enough to build a confusion matrix.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import string_array, union_all
from codestrata.ml import models
from codestrata.ml.filters import Filter
from codestrata.ml.models import CLASSES, Learner
from codestrata.operators.running import with_global_prefix_sum
from codestrata.runtime import run_in_parallel, materialize
from codestrata.schemas import ISSUE_KEY, PROJECT_KEY
from codestrata.vocabulary import NEUTRAL_CLASS


def _validate_n_folds(n_folds: int) -> int:
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {n_folds}")
    return n_folds


def with_issue_folds(df: DataFrame, n_folds: int = 10) -> DataFrame:
    """Add a ``fold`` column by hashing the issue key, so the assignment is deterministic across runs."""
    return df.withColumn(
        "fold", F.pmod(F.xxhash64(*ISSUE_KEY), _validate_n_folds(n_folds)).cast("int")
    )


def with_project_folds(df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Add a ``fold`` column by assigning whole projects to folds round-robin, in name order."""
    projects_df = df.select(*PROJECT_KEY).distinct().withColumn("one", F.lit(1))
    indexed_df = with_global_prefix_sum(projects_df, "one", PROJECT_KEY)
    return df.join(
        indexed_df.selectExpr(
            *PROJECT_KEY, f"int(sum_before % {_validate_n_folds(n_folds):d}) AS fold"
        ),
        PROJECT_KEY,
    )


def predict_out_of_fold(
    examples_df: DataFrame, learner: Learner, fallback: float, n_classes: int = 0
) -> DataFrame:
    """Add each example's ``prediction`` from a model trained on all other folds, or ``fallback`` if there are none.

    ``examples_df`` must have ``features``, ``label`` and ``fold`` columns and should be materialized. Folds are fitted
    in parallel. If ``n_classes`` is set, class ``probabilities`` are added too.
    """
    fold_stats = (
        examples_df.groupBy("fold")
        .agg(F.expr("array(min(label), max(label)) AS labels"))
        .collect()
    )

    def predict_fold(fold: int) -> DataFrame:
        train_labels = {
            label for row in fold_stats if row.fold != fold for label in row.labels
        }
        model = models.fit(
            learner, examples_df.where(f"fold <> {fold}"), train_labels, fallback
        )
        predictions_df = model.transform(examples_df.where(f"fold = {fold}"))
        probability_cols = (
            [models.class_probabilities(predictions_df, n_classes)] if n_classes else []
        )
        return predictions_df.select(
            *examples_df.columns, "prediction", *probability_cols
        )

    tasks = [partial(predict_fold, row.fold) for row in fold_stats] or [
        partial(predict_fold, 0)
    ]
    return union_all(run_in_parallel(examples_df.sparkSession, *tasks)).drop(
        "features", "label"
    )


def predict_classes_out_of_fold(
    examples_df: DataFrame,
    learner: Learner,
    fallback: str = NEUTRAL_CLASS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Add ``predicted_class``, the out-of-fold prediction of ``class_value``."""
    predictions_df = predict_out_of_fold(
        models.with_class_label(examples_df, classes), learner, classes.index(fallback)
    )
    return (
        models.build_label_decoder(classes).transform(predictions_df).drop("prediction")
    )


def cross_validate(
    dataset: DataFrame,
    learner: Learner,
    classes: Sequence[str] = CLASSES,
    filters: Sequence[Filter] = (),
) -> DataFrame:
    """Return each issue's ``class_value`` and ``fold`` with its out-of-fold ``predicted_class`` and ``probabilities``.

    ``dataset`` must have a ``fold`` column and should be materialized. Filters are refitted on each training split to
    avoid data leakage, and held-out rows are never resampled.
    """
    passthrough_cols = [*ISSUE_KEY, "class_value", "fold"]
    folds, observed_classes = dataset.agg(
        F.collect_set("fold"), F.collect_set("class_value")
    ).first()
    fallback = (
        NEUTRAL_CLASS
        if NEUTRAL_CLASS in observed_classes
        else min(observed_classes, default=NEUTRAL_CLASS)
    )
    if not filters or not folds:
        examples_df = models.with_class_label(
            materialize(models.examples(dataset, passthrough_cols)), classes
        )
        predictions_df = predict_out_of_fold(
            examples_df, learner, classes.index(fallback), len(classes)
        )
        return (
            models.build_label_decoder(classes)
            .transform(predictions_df)
            .select(*passthrough_cols, "predicted_class", "probabilities")
        )

    def predict_fold(fold: int) -> DataFrame:
        model = models.train_classifier(
            dataset.where(f"fold <> {fold}"), learner, classes, filters, fallback
        )
        predictions_df = models.classify(
            dataset.where(f"fold = {fold}"), model, with_probabilities=True
        )
        return materialize(
            predictions_df.select(*passthrough_cols, "predicted_class", "probabilities")
        )

    return union_all(
        run_in_parallel(
            dataset.sparkSession, *(partial(predict_fold, fold) for fold in folds)
        )
    )


def predict_times_out_of_fold(examples_df: DataFrame, learner: Learner) -> DataFrame:
    """Add ``predicted_time``, the out-of-fold prediction of ``time_spent``, clamped to be finite and non-negative.

    Times are long-tailed, so the model is trained on their logarithm. It therefore targets the typical time
    rather than the mean, which keeps the absolute error low.
    """
    predictions_df = predict_out_of_fold(
        examples_df.withColumn("label", F.expr("log1p(greatest(time_spent, 0))")),
        learner,
        0,
    )
    seconds_expr = (
        f"least(expm1(greatest(prediction, 0)), double({2**63 - 1})) AS predicted_time"
    )
    return predictions_df.selectExpr("* EXCEPT (prediction)", seconds_expr)


def compute_confusion_matrices(
    predictions_df: DataFrame, classifiers: list[str], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Count ``n_issues`` for every ``classifier``, true class and predicted class, and add the true class's size."""
    group_cols = ["classifier", "class_value", "predicted_class"]
    grid_df = predictions_df.sparkSession.range(1, numPartitions=1)
    for name, values in zip(group_cols, (classifiers, classes, classes)):
        grid_df = grid_df.withColumn(name, F.explode(string_array(values)))
    return (
        predictions_df.selectExpr(*group_cols, "1 AS n")
        .unionByName(grid_df.selectExpr(*group_cols, "0 AS n"))
        .groupBy(*group_cols)
        .agg(F.expr("sum(n) AS n_issues"))
        .withColumn(
            "n_in_class",
            F.expr("sum(n_issues) OVER (PARTITION BY classifier, class_value)"),
        )
    )


def compute_class_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per class.

    Precision is null for a class that is never predicted, and recall is null for one that never occurs.
    """
    unpivoted_df = predictions_df.selectExpr(
        "class_value = predicted_class AS hit",
        "stack(2, class_value, true, predicted_class, false) AS (class_value, actual)",
    )
    return unpivoted_df.groupBy("class_value").agg(
        F.expr("count_if(actual) AS n_issues"),
        F.expr("avg(double(hit)) FILTER (WHERE NOT actual) AS precision"),
        F.expr("avg(double(hit)) FILTER (WHERE actual) AS recall"),
        F.expr("avg(double(hit)) AS f1"),
    )


def compute_accuracy(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute classification accuracy, overall or per group."""
    return predictions_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_issues"),
        F.expr("avg(double(class_value = predicted_class)) AS accuracy"),
    )


def compute_time_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error and root mean squared error of ``predicted_time``, in seconds."""
    return predictions_df.agg(
        F.expr("count(*) AS n_issues"),
        F.expr("avg(abs(predicted_time - time_spent)) AS mean_absolute_error"),
        F.expr(
            "sqrt(avg(pow(predicted_time - time_spent, 2))) AS root_mean_squared_error"
        ),
    )
