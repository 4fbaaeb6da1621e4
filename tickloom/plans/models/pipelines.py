"""Fitted Spark ML pipelines as models, for estimators that can't be represented by a list of coefficients."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tickloom.sources.files import Location


@dataclass(frozen=True)
class FittedPipeline:
    """A wrapper for fitted ``stages`` that read the ``inputs`` as double columns and add a ``prediction`` column.

    ``means`` and ``scales`` describe the training inputs for drift monitoring. They aren't used to scale inputs.
    """

    inputs: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    stages: PipelineModel

    def with_prediction(
        self, df: DataFrame, output_col: str, get_input: Callable[[str], Column] = col
    ) -> DataFrame:
        """Add the prediction as ``output_col``. The stages see only the inputs, which avoids column name collisions."""
        inputs = (get_input(feature).alias(feature) for feature in self.inputs)
        scored = self.stages.transform(df.select(struct("*").alias("_row"), *inputs))
        return scored.select(
            col("_row").withField(output_col, col("prediction")).alias("_row")
        ).select("_row.*")


def save_stages(stages: PipelineModel, model_dir: Location) -> str:
    """Save fitted stages to a new directory and return its path relative to ``model_dir``."""
    relative_path = f"model_pipelines/{uuid.uuid4().hex}"
    stages.save(str(model_dir / relative_path))
    return relative_path


@lru_cache(maxsize=4)
def load_stages(spark: SparkSession, path: str) -> PipelineModel:
    """Load saved stages. They are immutable, so they are cached to avoid a reload in every micro-batch."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"The saved model {path} is missing.")
    return PipelineModel.load(path)
