"""Versioned model store. Each save writes a new version, so a failed save never corrupts the model in use.

Each version records a *purpose*, a short tag describing what it was trained on, so jobs can load the right model.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from codestrata import files

_VERSION_PREFIX = "version="
_PURPOSE_PREFIX = "_purpose."
_COMPLETE_MARKER = "_complete"


def save_model(
    spark: SparkSession, model: PipelineModel, model_dir: str, purpose: str = ""
) -> str:
    """Save ``model`` as a new version under ``model_dir`` and return that version's path."""
    path = f"{model_dir}/{_VERSION_PREFIX}{files.next_sequence_number(spark, model_dir, _VERSION_PREFIX)}"
    model.save(path)
    if purpose:
        files.create_marker(spark, f"{path}/{_PURPOSE_PREFIX}{purpose}")
    files.create_marker(spark, f"{path}/{_COMPLETE_MARKER}")
    return path


def has_model(spark: SparkSession, model_dir: str, purpose: str | None = None) -> bool:
    """Return whether ``model_dir`` contains a fully saved model, optionally filtered by ``purpose``."""
    return _find_latest_model_path(spark, model_dir, purpose) is not None


def load_model(
    spark: SparkSession, model_dir: str, purpose: str | None = None
) -> PipelineModel:
    """Load the latest fully saved model under ``model_dir``, optionally filtered by ``purpose``."""
    return PipelineModel.load(_require_model_path(spark, model_dir, purpose))


def get_latest_purpose(spark: SparkSession, model_dir: str) -> str:
    """Return the purpose of the latest fully saved model, or an empty string if it has none."""
    return _read_purpose(spark, _require_model_path(spark, model_dir, None))


def _require_model_path(
    spark: SparkSession, model_dir: str, purpose: str | None
) -> str:
    if path := _find_latest_model_path(spark, model_dir, purpose):
        return path
    raise FileNotFoundError(
        f"no model has been saved under {model_dir}"
        + (f" for {purpose}" if purpose else "")
    )


def _find_latest_model_path(
    spark: SparkSession, model_dir: str, purpose: str | None
) -> str | None:
    versions = range(
        files.next_sequence_number(spark, model_dir, _VERSION_PREFIX) - 1, 0, -1
    )
    paths = (f"{model_dir}/{_VERSION_PREFIX}{version}" for version in versions)
    complete_paths = (
        path for path in paths if files.exists(spark, f"{path}/{_COMPLETE_MARKER}")
    )
    return next(
        (
            path
            for path in complete_paths
            if purpose in (None, _read_purpose(spark, path))
        ),
        None,
    )


def _read_purpose(spark: SparkSession, path: str) -> str:
    return next(
        (
            name.removeprefix(_PURPOSE_PREFIX)
            for name in files.children(spark, path)
            if name.startswith(_PURPOSE_PREFIX)
        ),
        "",
    )
