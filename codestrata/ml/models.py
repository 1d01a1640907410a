"""Training, saving and applying effort models.

A model is a standard MLlib pipeline that maps the dataset's feature columns to a prediction, so any Spark
application can load it. Key and target columns are never model inputs. Fitted filters are its first stages.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, PipelineModel, Transformer, classification, regression
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import quoted, string_array
from codestrata.ml.filters import Filter, Formulas
from codestrata.operators.columns import (
    COUNT_LISTS,
    pack_count_lists,
    align_to_vocabularies,
    expand_count_lists,
)
from codestrata.runtime import materialize
from codestrata.vocabulary import (
    ARCHITECTURAL_REFACTORINGS,
    CLASS_LABELS,
    COMMIT_METRICS,
    FEATURES,
    NEUTRAL_CLASS,
    PACKAGE_METRICS,
)

CLASSES = CLASS_LABELS[3]

# Estimator class and default hyperparameters for each model name. Most count features are sparse,
# so the linear models use an L1 penalty, which performs feature selection within each training set.
CLASSIFIERS = {
    "decision_tree": (
        classification.DecisionTreeClassifier,
        {"maxDepth": 4, "minInstancesPerNode": 5, "seed": 0},
    ),
    "random_forest": (
        classification.RandomForestClassifier,
        {"maxDepth": 5, "minInstancesPerNode": 3, "seed": 0},
    ),
    "logistic_regression": (
        classification.LogisticRegression,
        {"regParam": 0.04, "elasticNetParam": 0.8, "maxIter": 15},
    ),
}
REGRESSORS = {
    "linear_regression": (
        regression.LinearRegression,
        {"regParam": 0.05, "elasticNetParam": 1, "solver": "normal"},
    ),
    "random_forest": (
        regression.RandomForestRegressor,
        {"maxDepth": 6, "minInstancesPerNode": 3, "seed": 0},
    ),
    "gradient_boosting": (
        regression.GBTRegressor,
        {"maxDepth": 3, "maxIter": 30, "seed": 0},
    ),
}

_COUNT_EXPRS = {
    entry: f"{name}[{idx}]"
    for name, entries in COUNT_LISTS.items()
    for idx, entry in enumerate(entries)
}

# SQL expression for each model input, keyed by name: the 124 features plus three count totals.
INPUT_EXPRS = {
    **{name: name for name in COMMIT_METRICS + PACKAGE_METRICS},
    **_COUNT_EXPRS,
    **{
        f"all_{name}": f"aggregate({name}, 0D, (total, n) -> total + n)"
        for name in COUNT_LISTS
    },
    "all_architectural": " + ".join(
        _COUNT_EXPRS[name]
        for name in ARCHITECTURAL_REFACTORINGS
        if name in _COUNT_EXPRS
    ),
}


@dataclass(frozen=True)
class Learner:
    """A named model type and its MLlib parameters. An unknown name or parameter fails on construction."""

    kinds: dict[str, tuple[type[Estimator], dict]] = field(repr=False)
    name: str
    options: dict | None = None

    def __post_init__(self):
        if self.name not in self.kinds:
            raise ValueError(
                f"unknown model {self.name!r}; choose from {', '.join(self.kinds)}"
            )
        try:
            self.estimator()
        except TypeError as error:
            raise ValueError(f"bad options for {self.name!r}: {error}") from error

    def estimator(self) -> Estimator:
        """Create a new estimator, since instances must not be shared between concurrent fits."""
        estimator_cls, defaults = self.kinds[self.name]
        return estimator_cls(**defaults | (self.options or {}))


def build_feature_stages() -> list[Transformer]:
    """Build the stages that apply a signed log transform to the inputs and assemble the ``features`` vector.

    The stages are stateless, so they can run once before cross-validation without data leakage.
    """
    input_cols = [f"input_{name.replace('-', '_')}" for name in INPUT_EXPRS]
    log_exprs = (
        f"signum({expr}) * log1p(abs({expr})) AS {name}"
        for expr, name in zip(INPUT_EXPRS.values(), input_cols)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(log_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
    ]


def examples(dataset: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Return the dataset's ``passthrough_cols`` and its assembled ``features`` vector."""
    return (
        PipelineModel(build_feature_stages())
        .transform(dataset)
        .select(*passthrough_cols, "features")
    )


def with_class_label(df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add a ``label`` column with the index of ``class_value`` in ``classes``."""
    class_index = F.array_position(string_array(classes), F.col("class_value")) - 1.0
    return df.select(
        "*",
        class_index.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": list(classes)}}
        ),
    )


def build_constant_model(prediction: float, is_certain: bool) -> Transformer:
    """Build a constant predictor for training data with fewer than two distinct labels.

    ``is_certain`` indicates that every training example had the predicted label.
    """
    select_list = f"{float(prediction)!r}D AS prediction, {is_certain} AS is_certain"
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def class_probabilities(predictions_df: DataFrame, n_classes: int) -> Column:
    """Return the ``probabilities`` array column, in class order. It is uniform if the model had no training data."""
    if "probability" in predictions_df.columns:
        return vector_to_array(F.col("probability")).alias("probabilities")
    probability_expr = f"IF(is_certain, double(label = prediction), 1 / {n_classes:d})"
    return F.expr(
        f"transform(sequence(0, {n_classes - 1:d}), label -> {probability_expr}) AS probabilities"
    )


def fit(
    learner: Learner, train_df: DataFrame, labels: set[float], fallback: float
) -> Transformer:
    """Fit a model, or return a constant predictor if there are fewer than two distinct labels.

    ``labels`` must include the minimum and maximum training label. If it is empty, the model predicts ``fallback``.
    """
    if len(labels) < 2:
        return build_constant_model(min(labels, default=fallback), bool(labels))
    return learner.estimator().fit(train_df)


def build_label_decoder(classes: Sequence[str] = CLASSES) -> Transformer:
    """Build the stage that maps the ``prediction`` index to ``predicted_class``."""
    return IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=list(classes)
    )


def build_filter_stage(formulas: Formulas) -> Transformer:
    """Build the stage that applies a fitted filter. Dropped features are set to 0, so they carry no signal."""

    def build_feature_expr(name: str) -> str:
        return formulas.get(name, "0D").format(INPUT_EXPRS[name])

    exprs = {
        name: build_feature_expr(name) for name in COMMIT_METRICS + PACKAGE_METRICS
    }
    exprs |= {
        name: f"array({', '.join(map(build_feature_expr, entries))})"
        for name, entries in COUNT_LISTS.items()
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(exprs)}), {select_list} FROM __THIS__"
    )


def train_classifier(
    dataset: DataFrame,
    learner: Learner,
    classes: Sequence[str] = CLASSES,
    filters: Sequence[Filter] = (),
    fallback: str = NEUTRAL_CLASS,
) -> PipelineModel:
    """Fit and apply each filter in order, then train a ``class_value`` classifier on the full dataset.

    If the dataset is empty, the model always predicts ``fallback``.
    """
    filter_stages = []
    for preprocessor in filters:
        filtered_df, formulas = preprocessor.fit(expand_count_lists(dataset))
        dataset = materialize(filtered_df)
        filter_stages.append(build_filter_stage(formulas))
    packed_df = pack_count_lists(
        align_to_vocabularies(dataset, [FEATURES]) if filters else dataset
    )
    train_df = materialize(
        with_class_label(examples(packed_df, ["class_value"]), classes)
    )
    labels = {row.label for row in train_df.select("label").distinct().collect()}
    model = fit(learner, train_df, labels, classes.index(fallback))
    return PipelineModel(
        [*filter_stages, *build_feature_stages(), model, build_label_decoder(classes)]
    )


def get_model_classes(model: PipelineModel) -> list[str]:
    """Return the class labels of a model trained by :func:`train_classifier`."""
    return model.stages[-1].getLabels()


def classify(
    dataset: DataFrame, model: PipelineModel, with_probabilities: bool = False
) -> DataFrame:
    """Add ``predicted_class`` to a dataset. A wide dataset is returned with its counts packed into arrays.

    ``with_probabilities`` also adds the predicted class's ``probability`` and the ``probabilities`` of all classes in
    ascending order of effort. Raises ``ValueError`` if the model was saved with a different feature set.
    """
    statements = [
        stage.getStatement()
        for stage in model.stages
        if isinstance(stage, SQLTransformer)
    ]
    if build_feature_stages()[0].getStatement() not in statements:
        raise ValueError("the model was saved for other features")
    packed_df = pack_count_lists(dataset)
    input_cols = [*COMMIT_METRICS, *PACKAGE_METRICS, *COUNT_LISTS]
    predictions_df = model.transform(
        packed_df.select(
            F.struct(*map(quoted, packed_df.columns)).alias("given"), *input_cols
        )
    )
    if not with_probabilities:
        return predictions_df.select("given.*", "predicted_class")
    scored_df = predictions_df.select(
        "given",
        "predicted_class",
        class_probabilities(predictions_df, len(get_model_classes(model))),
    )
    return scored_df.selectExpr(
        "given.*",
        "predicted_class",
        "array_max(probabilities) AS probability",
        "probabilities",
    )
