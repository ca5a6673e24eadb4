"""Persistence of fitted models for reuse across runs."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from postlens.sources.paths import find_paths, touch

_COMPLETION_MARKER = "_SAVED"


def find_saved_model(spark: SparkSession, model_dir: str) -> str | None:
    """Return the path of the model in `model_dir`, or None. Incomplete saves are ignored."""
    markers = find_paths(spark, f"{model_dir}/model-*/{_COMPLETION_MARKER}")
    return markers[0].removesuffix(f"/{_COMPLETION_MARKER}") if markers else None


def save_if_absent(
    spark: SparkSession, model_dir: str, fit_and_save: Callable[[str], object]
) -> str:
    """Return the saved model's path, calling `fit_and_save` with a new path if none exists."""
    path = find_saved_model(spark, model_dir)
    if path is None:
        path = f"{model_dir}/model-{uuid.uuid4().hex}"
        fit_and_save(path)
        touch(spark, f"{path}/{_COMPLETION_MARKER}")
    return path
