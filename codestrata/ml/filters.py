"""Named preprocessing filters for a wide dataset. Key and target columns pass through unchanged.

Fitting a filter returns *formulas*: one SQL template per retained feature, with ``{0}`` as the placeholder for its
value. They form a plain projection, so they also apply to unseen rows. Resampling filters modify the training rows
instead.
"""

import inspect
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from codestrata.frames import quoted
from codestrata.ml import entropy, oversampling, subsets
from codestrata.operators.columns import feature_columns, expand_count_lists
from codestrata.operators.statistics import rank_by_anova, profile_columns
from codestrata.runtime import materialize

Formulas = dict[str, str]

_IDENTITY_FORMULA = "{0}"


def min_max(wide: DataFrame, low: float = 0.0, high: float = 1.0) -> Formulas:
    """Scale every feature to the range ``low`` to ``high``. A constant feature becomes ``low``."""
    return dict.fromkeys(feature_columns(wide), f"{float(low)!r}D") | {
        name: f"({{0}} - {stats.low!r}D) / {stats.high - stats.low!r}D * {float(high - low)!r}D + {float(low)!r}D"
        for name, stats in profile_columns(wide, feature_columns(wide)).items()
    }


def z_score(wide: DataFrame) -> Formulas:
    """Standardize every feature to mean 0 and standard deviation 1. A constant feature becomes 0."""
    profile = profile_columns(wide, feature_columns(wide))
    scaled = {
        name: f"({{0}} - {stats.mean!r}D) / {stats.deviation!r}D"
        for name, stats in profile.items()
    }
    return dict.fromkeys(feature_columns(wide), "0D") | scaled


def logarithm(wide: DataFrame) -> Formulas:
    """Apply the signed log transform ``sign(x) * ln(1 + |x|)`` to every feature to compress long tails."""
    return dict.fromkeys(feature_columns(wide), "signum({0}) * log1p(abs({0}))")


def drop_constant(wide: DataFrame) -> Formulas:
    """Drop features that have the same value in every row."""
    return dict.fromkeys(
        profile_columns(wide, feature_columns(wide)), _IDENTITY_FORMULA
    )


def select_best(wide: DataFrame, n_features: int = 20) -> Formulas:
    """Select the top ``n_features`` features, ranked by univariate ANOVA against ``class_value``."""
    ranking_df = rank_by_anova(wide, feature_columns(wide), "class_value")
    return {
        row.feature: _IDENTITY_FORMULA
        for row in ranking_df.where(f"feature_rank <= {n_features:d}").collect()
    }


def discretize(wide: DataFrame) -> Formulas:
    """Replace every feature with its bin index, using supervised entropy-based binning."""
    return build_binning_formulas(feature_columns(wide), _fit_entropy_cuts(wide))


def select_subset(wide: DataFrame) -> Formulas:
    """Select a predictive, low-redundancy feature subset using correlation-based feature selection."""
    return dict.fromkeys(
        subsets.select_subset(wide, _fit_entropy_cuts(wide)).picks, _IDENTITY_FORMULA
    )


def rebalance(
    wide: DataFrame, n_neighbours: int = oversampling.N_NEIGHBOURS, seed: int = 0
) -> DataFrame:
    """Balance the classes with synthetic rows interpolated between similar issues (SMOTE)."""
    balanced_df = materialize(oversampling.oversample(wide, n_neighbours, seed))
    return expand_count_lists(balanced_df, {"features": feature_columns(wide)}).select(
        *map(quoted, wide.columns)
    )


_RESAMPLING_FILTERS = (rebalance,)
FILTERS = {
    func.__name__: func
    for func in (
        min_max,
        z_score,
        logarithm,
        drop_constant,
        select_best,
        discretize,
        select_subset,
        *_RESAMPLING_FILTERS,
    )
}


@dataclass(frozen=True)
class Filter:
    """A filter from :data:`FILTERS` and its options. Calling it fits the filter and returns the transformed dataset."""

    name: str
    options: dict

    def __call__(self, wide: DataFrame) -> DataFrame:
        return self.fit(wide)[0]

    def fit(self, train_df: DataFrame) -> tuple[DataFrame, Formulas]:
        """Fit the filter and return the transformed training data and the formulas to apply to unseen rows."""
        func = FILTERS[self.name]
        if func in _RESAMPLING_FILTERS:
            return func(train_df, **self.options), dict.fromkeys(
                feature_columns(train_df), _IDENTITY_FORMULA
            )
        formulas = func(train_df, **self.options) if feature_columns(train_df) else {}
        return apply_formulas(train_df, formulas), formulas


def create_filter(name: str, options: dict | None = None) -> Filter:
    """Create a filter by name, failing fast on an unknown name or option."""
    if name not in FILTERS:
        raise ValueError(f"unknown filter {name!r}; choose from {', '.join(FILTERS)}")
    unknown_options = (options or {}).keys() - list(
        inspect.signature(FILTERS[name]).parameters
    )[1:]
    if unknown_options:
        raise ValueError(
            f"the filter {name!r} has no options {sorted(unknown_options)}"
        )
    return Filter(name, options or {})


def create_filters(
    names: Sequence[str], options: dict[str, dict] | None = None
) -> list[Filter]:
    """Create a list of filters to apply in order. ``options`` is keyed by filter name."""
    if unused := (options or {}).keys() - set(names):
        raise ValueError(
            f"options were given for filters that are not applied: {sorted(unused)}"
        )
    return [create_filter(name, (options or {}).get(name)) for name in names]


def build_binning_formulas(
    features: Sequence[str], cut_points: dict[str, list[float]]
) -> Formulas:
    """Build formulas that map each feature to its 1-based bin index."""
    return {name: entropy.bin_index_sql(cut_points.get(name, ())) for name in features}


def apply_formulas(wide: DataFrame, formulas: Formulas) -> DataFrame:
    """Apply formulas to a wide dataset, dropping any feature without a formula."""
    dropped_cols = set(feature_columns(wide)) - formulas.keys()
    projection = {
        quoted(name): formulas.get(name, _IDENTITY_FORMULA)
        for name in wide.columns
        if name not in dropped_cols
    }
    return wide.selectExpr(
        *(
            f"{formula.format(column)} AS {column}"
            for column, formula in projection.items()
        )
    )


def _fit_entropy_cuts(wide: DataFrame) -> dict[str, list[float]]:
    classes = sorted(
        name for (name,) in wide.select("class_value").dropna().distinct().collect()
    )
    return (
        entropy.collect_cut_points(
            entropy.compute_entropy_bins(wide, feature_columns(wide), classes)
        )
        if classes
        else {}
    )
