"""Train, evaluate and apply models that predict issue effort from the effort dataset.

``classifier`` and ``regressor`` name a model type from :mod:`codestrata.ml.models`, and ``options`` holds its
MLlib parameters. Models use all 124 features unless ``filters`` from :mod:`codestrata.ml.filters` are applied first;
``filter_options`` maps each filter name to its options.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, string_array, union_all
from codestrata.ml import curves, models, validation
from codestrata.ml.filters import Filter, create_filters
from codestrata.ml.models import CLASSIFIERS, REGRESSORS, Learner
from codestrata.ml.store import has_model, load_model, get_latest_purpose, save_model
from codestrata.plans.dataset import (
    Preparation,
    assign_effort_classes,
    build_effort_dataset,
    build_refactored_issues,
)
from codestrata.plans.tables import open_tables
from codestrata.runtime import run_in_parallel, materialize
from codestrata.schemas import ISSUE_KEY, PROJECT_KEY
from codestrata.sources.warehouse import Warehouse
from codestrata.vocabulary import CLASS_LABELS

DEFAULT_CLASSIFIER = "decision_tree"
DEFAULT_FOLDS = 10
_KEY_AND_LABEL_COLUMNS = [*ISSUE_KEY, "class_value"]


def train_effort_classifier(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
    classifier: str = DEFAULT_CLASSIFIER,
    options: dict | None = None,
    n_folds: int = DEFAULT_FOLDS,
    outliers: str = "p95",
    method: str = "frequency",
    n_classes: int = 3,
    filters: Sequence[str] = (),
    filter_options: dict | None = None,
) -> DataFrame:
    """Cross-validate a classifier, write its evaluation metrics, and save a model trained on all issues.

    Returns the out-of-fold prediction for each issue. Metrics are written to ``classifier_confusion``,
    ``classifier_accuracy`` and ``classifier_class_scores``. ``outliers``, ``method`` and ``n_classes`` select one of
    the ``prepare_datasets`` variants. Filters are fitted on the training folds only and are saved with the model.
    """
    preparation = Preparation(outliers, method, n_classes)
    learner = Learner(CLASSIFIERS, classifier, options)
    chain = create_filters(filters, filter_options)
    warehouse = Warehouse(spark, warehouse_dir)
    dataset = materialize(
        build_effort_dataset(open_tables(spark, source_dir), preparation)
    )
    return _evaluate_and_save(
        dataset, warehouse, learner, preparation, n_folds, chain, model_dir
    )


def _evaluate_and_save(
    dataset: DataFrame,
    warehouse: Warehouse,
    learner: Learner,
    preparation: Preparation = Preparation(),
    n_folds: int = DEFAULT_FOLDS,
    chain: Sequence[Filter] = (),
    model_dir: str | None = None,
) -> DataFrame:
    """Run the evaluation and training steps of :func:`train_effort_classifier` on a materialised dataset."""
    spark = dataset.sparkSession
    classes = CLASS_LABELS[preparation.n_classes]

    def evaluate() -> DataFrame:
        out_of_fold = validation.cross_validate(
            validation.with_issue_folds(dataset, n_folds), learner, classes, chain
        )
        predictions = warehouse.publish(
            "classifier_held_out", out_of_fold.drop("probabilities")
        )
        with_classifier = predictions.withColumn("classifier", F.lit(learner.name))
        confusion_matrix = validation.compute_confusion_matrices(
            with_classifier, [learner.name], classes
        )
        run_in_parallel(
            spark,
            partial(warehouse.publish, "classifier_confusion", confusion_matrix),
            partial(
                warehouse.publish,
                "classifier_accuracy",
                validation.compute_accuracy(predictions),
            ),
            partial(
                warehouse.publish,
                "classifier_class_scores",
                validation.compute_class_metrics(predictions),
            ),
        )
        return predictions

    def train_and_save() -> None:
        model = models.train_classifier(dataset, learner, classes, chain)
        save_model(spark, model, model_dir or warehouse.model_path, preparation.label)

    return run_in_parallel(spark, evaluate, train_and_save)[0]


def evaluate_probabilities(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    classifier: str = "logistic_regression",
    options: dict | None = None,
    n_folds: int = 10,
    filters: Sequence[str] = (),
    filter_options: dict | None = None,
) -> DataFrame:
    """Compute out-of-fold class probabilities for each issue and evaluate how well they rank the issues.

    ``n_true`` and ``n_false`` are the true and false positives for ``target_class``, using the row's probability as an
    inclusive threshold. The ROC and precision-recall curve points are written to ``classifier_curves``, and the exact
    areas under the curves to ``classifier_curve_areas``. Filters are fitted on the training folds only.
    """
    learner = Learner(CLASSIFIERS, classifier, options)
    chain = create_filters(filters, filter_options)
    warehouse = Warehouse(spark, warehouse_dir)
    dataset = materialize(
        validation.with_issue_folds(
            build_effort_dataset(open_tables(spark, source_dir)), n_folds
        )
    )
    class_probs = F.explode(
        F.map_from_arrays(string_array(models.CLASSES), "probabilities")
    ).alias(*curves.THRESHOLD_KEY)
    out_of_fold = validation.cross_validate(dataset, learner, filters=chain)
    scores = materialize(
        out_of_fold.select(*_KEY_AND_LABEL_COLUMNS, "fold", class_probs)
    )
    curve_points = warehouse.publish(
        "classifier_curves", curves.compute_threshold_curves(scores)
    )
    auc = warehouse.publish("classifier_curve_areas", curves.compute_auc(curve_points))
    return lookup_join(
        lookup_join(scores, curve_points, curves.THRESHOLD_KEY), auc, ["target_class"]
    ).select(
        *ISSUE_KEY,
        "target_class",
        "class_value",
        "fold",
        "probability",
        "n_true",
        "n_false",
        "roc_area",
        "pr_area",
    )


def predict_effort(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
    created_before: str = "2021-01-01",
    classifier: str = DEFAULT_CLASSIFIER,
    options: dict | None = None,
) -> DataFrame:
    """Train and save a model on dataset issues created before the cutoff, then classify all other refactored issues.

    Predictions cover later issues, outliers and issues without logged time, and are written to ``effort_predictions``.
    ``class_value`` is the true label for issues in the dataset. By default the model is saved to a separate warehouse
    directory, so it never replaces a model trained on all issues.
    """
    learner = Learner(CLASSIFIERS, classifier, options)
    warehouse = Warehouse(spark, warehouse_dir)
    model_dir = model_dir or f"{warehouse.model_path}_early"
    cutoff = date.fromisoformat(created_before)
    purpose = f"{Preparation().label}.before-{cutoff}"
    tables = open_tables(spark, source_dir)
    issues_before_cutoff = tables.issue_rows.where(
        f"creation_date < TIMESTAMP_NTZ '{cutoff}'"
    )

    refactored_issues = materialize(build_refactored_issues(tables))
    labels = materialize(
        assign_effort_classes(
            refactored_issues.where("time_spent <> 0").select(*ISSUE_KEY, "time_spent")
        )
        .join(
            issues_before_cutoff.selectExpr(*ISSUE_KEY, "true AS trains").distinct(),
            ISSUE_KEY,
            "left",
        )
        .drop("time_spent")
    )
    labelled = refactored_issues.join(labels, ISSUE_KEY, "left")
    save_model(
        spark,
        models.train_classifier(labelled.where("trains"), learner),
        model_dir,
        purpose,
    )

    predictions = models.classify(
        labelled.where("trains IS NULL"), load_model(spark, model_dir, purpose)
    )
    return warehouse.publish(
        "effort_predictions",
        predictions.select(*_KEY_AND_LABEL_COLUMNS, "predicted_class"),
    )


def score_issues(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    warehouse_dir: str | None = None,
    with_probabilities: bool = False,
) -> DataFrame:
    """Classify every refactored issue using a saved model and write the results to ``issue_scores``.

    If ``model_dir`` is given, its latest model is used and must match the dataset's features. Otherwise the warehouse's
    latest model for the full default dataset is used, and is trained as in ``train_effort_classifier`` if missing.
    ``class_value`` is the issue's label in the dataset variant the model was saved for, or null if it is not in it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    purpose = get_latest_purpose(spark, model_dir) if model_dir else Preparation().label
    # Compute the features once: training and scoring both need them, and they dominate the cost of each.
    get_features = cache(
        lambda: materialize(build_refactored_issues(open_tables(spark, source_dir)))
    )
    if model_dir is None and not has_model(spark, warehouse.model_path, purpose):
        dataset = materialize(
            assign_effort_classes(get_features().where("time_spent <> 0"))
        )
        _evaluate_and_save(dataset, warehouse, Learner(CLASSIFIERS, DEFAULT_CLASSIFIER))
    model = load_model(spark, model_dir or warehouse.model_path, purpose)
    refactored_issues = get_features()
    predictions = models.classify(refactored_issues, model, with_probabilities)

    preparation = (
        Preparation.from_label(purpose)
        if purpose
        else Preparation(n_classes=len(models.get_model_classes(model)))
    )
    labels = assign_effort_classes(
        refactored_issues.where("time_spent <> 0").select(*ISSUE_KEY, "time_spent"),
        preparation,
    )
    prediction_columns = predictions.drop(*refactored_issues.columns).columns
    labelled = predictions.join(
        labels.select(*_KEY_AND_LABEL_COLUMNS), ISSUE_KEY, "left"
    )
    return warehouse.publish(
        "issue_scores", labelled.select(*_KEY_AND_LABEL_COLUMNS, *prediction_columns)
    )


def score_dataset(
    spark: SparkSession,
    dataset_path: str,
    model_dir: str,
    with_probabilities: bool = False,
) -> DataFrame:
    """Add ``predicted_class`` to any Parquet dataset with the 124 features, in wide format or with count lists."""
    return models.classify(
        spark.read.parquet(dataset_path),
        load_model(spark, model_dir),
        with_probabilities,
    )


def compare_classifiers(
    spark: SparkSession, source_dir: str, n_folds: int = 10
) -> DataFrame:
    """Cross-validate every classifier type on the same folds and return the confusion matrices."""
    dataset = build_effort_dataset(open_tables(spark, source_dir))
    examples = materialize(
        validation.with_issue_folds(
            models.examples(dataset, _KEY_AND_LABEL_COLUMNS), n_folds
        )
    )

    def predict(name: str) -> DataFrame:
        return validation.predict_classes_out_of_fold(
            examples, Learner(CLASSIFIERS, name)
        ).withColumn("classifier", F.lit(name))

    predictions = union_all(
        run_in_parallel(spark, *(partial(predict, name) for name in CLASSIFIERS))
    )
    return validation.compute_confusion_matrices(predictions, list(CLASSIFIERS))


def cross_project_classifier(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    classifier: str = DEFAULT_CLASSIFIER,
    options: dict | None = None,
    n_folds: int = 5,
) -> DataFrame:
    """Classify each issue with a model trained only on other projects, and write ``cross_project_accuracy``."""
    learner = Learner(CLASSIFIERS, classifier, options)
    warehouse = Warehouse(spark, warehouse_dir)
    examples = materialize(
        models.examples(
            build_effort_dataset(open_tables(spark, source_dir)), _KEY_AND_LABEL_COLUMNS
        )
    )
    with_folds = materialize(validation.with_project_folds(examples, n_folds))
    predictions = warehouse.publish(
        "cross_project_held_out",
        validation.predict_classes_out_of_fold(with_folds, learner),
    )
    warehouse.publish(
        "cross_project_accuracy", validation.compute_accuracy(predictions, *PROJECT_KEY)
    )
    return predictions


def effort_regression(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    regressor: str = "linear_regression",
    options: dict | None = None,
    n_folds: int = 10,
) -> DataFrame:
    """Cross-validate a regressor on time spent per issue, in seconds, and write the errors to ``regression_errors``."""
    learner = Learner(REGRESSORS, regressor, options)
    warehouse = Warehouse(spark, warehouse_dir)
    examples = models.examples(
        build_effort_dataset(open_tables(spark, source_dir)), [*ISSUE_KEY, "time_spent"]
    )
    with_folds = materialize(validation.with_issue_folds(examples, n_folds))
    predictions = warehouse.publish(
        "regression_held_out", validation.predict_times_out_of_fold(with_folds, learner)
    )
    warehouse.publish("regression_errors", validation.compute_time_errors(predictions))
    return predictions
