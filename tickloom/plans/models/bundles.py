"""Saved models. A bundle holds a model with its scaler, input list, target, name and test metrics.

The model is either linear, defined by its coefficients, or any fitted Spark ML pipeline, saved alongside the bundle.
Older bundles are often incomplete; :func:`resolve_bundles` defines the fallback rules for them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    forall,
    lit,
    size,
    when,
)

from tickloom.functions.numbers import is_finite
from tickloom.operators.ridge import LinearModel
from tickloom.plans.features.definitions import TARGET
from tickloom.plans.models.pipelines import FittedPipeline, load_stages, save_stages
from tickloom.schemas import FEATURES
from tickloom.sources.files import Location
from tickloom.sources.workspace import utc_now_iso

DEFAULT_MODEL_NAME = "model"

Model = LinearModel | FittedPipeline


@dataclass(frozen=True)
class Bundle:
    """A resolved bundle, ``applicable`` if it has a finite coefficient per input or a pipeline for those inputs."""

    bundle_id: int | None
    model_name: str
    yhat_type: str
    model: Model
    applicable: bool
    used_fallback: bool = False


_NO_BUNDLE = Bundle(
    None, DEFAULT_MODEL_NAME, TARGET, LinearModel([], [], [], [], 0.0), applicable=False
)


def resolve_bundles(
    bundles: DataFrame, available: Sequence[str] = FEATURES
) -> DataFrame:
    """Resolve each bundle's inputs, scaler and applicability against the ``available`` features.

    ``inputs`` is taken from ``features``. If that list is missing, empty or names an unknown column,
    all available features are used instead (``used_fallback``). A scaler is applied only if it has
    a finite mean and a finite, non-zero scale per input (``scaled``); otherwise inputs are left unscaled.
    A pipeline reads its inputs by name, so it is not applicable to fallback inputs.
    """

    def all_match(array_col: str, predicate: Callable[[Column], Column]) -> Column:
        return coalesce(forall(array_col, predicate), lit(False))

    def is_valid_vector(
        array_col: str, predicate: Callable[[Column], Column] = is_finite
    ) -> Column:
        return all_match(array_col, predicate) & (size(array_col) == size("inputs"))

    def resolve_scaler_param(array_col: str, default: float) -> Column:
        return when(col("scaled"), col(array_col)).otherwise(
            array_repeat(lit(default), size("inputs"))
        )

    features_valid = all_match("features", lambda name: name.isin(*available)) & (
        size("features") > 0
    )
    scaler_valid = is_valid_vector("scaler.means") & is_valid_vector(
        "scaler.scales", lambda x: is_finite(x) & (x != 0)
    )
    is_linear = col("pipeline_path").isNull()
    return (
        bundles.withColumn("used_fallback", ~features_valid)
        .withColumn(
            "inputs",
            when(col("used_fallback"), lit(list(available))).otherwise(col("features")),
        )
        .withColumn("scaled", scaler_valid)
        .select(
            "saved_at",
            "bundle_id",
            coalesce("model_name", lit(DEFAULT_MODEL_NAME)).alias("model_name"),
            coalesce("target", lit(TARGET)).alias("yhat_type"),
            "inputs",
            resolve_scaler_param("scaler.means", 0.0).alias("means"),
            resolve_scaler_param("scaler.scales", 1.0).alias("scales"),
            col("coefficients").alias("weights"),
            "intercept",
            "used_fallback",
            "scaled",
            "pipeline_path",
            when(is_linear, is_valid_vector("coefficients"))
            .otherwise(~col("used_fallback"))
            .alias("applicable"),
        )
    )


def get_current_bundle(
    bundles: DataFrame, available: Sequence[str] = FEATURES
) -> Bundle:
    """Return the bundle with the highest ``bundle_id``."""
    row = resolve_bundles(bundles, available).orderBy(desc("bundle_id")).first()
    return _NO_BUNDLE if row is None else _load_bundle(bundles.sparkSession, row)


def load_pipeline_bundles(resolved: DataFrame) -> list[Bundle]:
    """Load the applicable pipeline bundles in ``resolved``. Pipelines can only be loaded on the driver."""
    rows = resolved.filter(
        col("applicable") & col("pipeline_path").isNotNull()
    ).collect()
    return [_load_bundle(resolved.sparkSession, row) for row in rows]


def save_bundle(
    bundle_dir: Location,
    model: Model,
    name: str,
    target: str,
    metrics: Mapping[str, object],
) -> int:
    """Save a model as the next bundle in ``bundle_dir``, in portable JSON, and return its id.

    A pipeline is written alongside that directory first, so readers never see a bundle without its model.
    """
    if isinstance(model, FittedPipeline):
        parameters = {"pipeline_path": save_stages(model.stages, bundle_dir.parent())}
    else:
        parameters = {"coefficients": model.weights, "intercept": model.intercept}
    content = {
        "model_name": name,
        "target": target,
        "features": model.inputs,
        "scaler": {"means": model.means, "scales": model.scales},
        **parameters,
        "test_metrics": dict(metrics),
    }
    return _publish_next(bundle_dir, content)


def republish_bundle(bundle_dir: Location, bundle_id: int) -> int:
    """Copy a bundle to the next id in ``bundle_dir`` and return that id. Any pipeline is shared, not copied."""
    if not _bundle_path(bundle_dir, bundle_id).exists():
        raise FileNotFoundError(f"There is no bundle {bundle_id} in {bundle_dir}.")
    return _publish_next(bundle_dir, _bundle_path(bundle_dir, bundle_id).read_json())


def list_bundle_ids(bundle_dir: Location) -> list[int]:
    """List the bundle ids in ``bundle_dir``, oldest first."""
    return [int(name.removesuffix(".json")) for name in bundle_dir.names()]


def _bundle_path(bundle_dir: Location, bundle_id: int) -> Location:
    return bundle_dir / f"{bundle_id:010d}.json"


def _publish_next(bundle_dir: Location, content: dict) -> int:
    bundle_id = max(list_bundle_ids(bundle_dir), default=0) + 1
    _bundle_path(bundle_dir, bundle_id).publish_json(
        content | {"bundle_id": bundle_id, "saved_at": utc_now_iso()}
    )
    return bundle_id


def _load_bundle(spark: SparkSession, row: Row) -> Bundle:
    if row.applicable and row.pipeline_path is not None:
        model = FittedPipeline(
            row.inputs, row.means, row.scales, load_stages(spark, row.pipeline_path)
        )
    else:
        weights = row.weights if row.applicable else [math.nan] * len(row.inputs)
        model = LinearModel(row.inputs, row.means, row.scales, weights, row.intercept)
    return Bundle(
        row.bundle_id,
        row.model_name,
        row.yhat_type,
        model,
        row.applicable,
        row.used_fallback,
    )
