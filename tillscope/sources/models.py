"""Save and load fitted models, which are dataclasses of plain numeric values."""

from dataclasses import asdict
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from tillscope.sources.storage import read_json, write_json

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, path: str) -> str:
    """Write ``model`` as JSON and return the path."""
    write_json(spark, path, asdict(model))
    return path


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load an instance of ``model_class`` from JSON."""
    return model_class(**read_json(spark, path))
