"""Score feature rows with saved models. Null or infinite inputs are replaced with 0 before scaling."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.functions.columns import ColumnOrName, exactly
from tickloom.functions.numbers import finite
from tickloom.functions.times import MICROS_PER_HOUR, floor_hour
from tickloom.operators.asof import join_hourly_as_of
from tickloom.operators.frames import union_all
from tickloom.operators.ranking import last_per_key
from tickloom.operators.ridge import MODEL_COLUMNS
from tickloom.operators.skew import LookupTable
from tickloom.plans.features.serving import build_feature_history, build_latest_features
from tickloom.plans.models.bundles import Bundle, load_pipeline_bundles, resolve_bundles
from tickloom.schemas import FEATURES
from tickloom.sources.scratch import materialize, create_scratch_folder
from tickloom.sources.tables import load
from tickloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

_BUNDLES_PER_BLOCK = 500


def zero_filled(value: ColumnOrName) -> Column:
    """Replace a null or non-finite model input with 0."""
    return coalesce(finite(value), lit(0.0))


def score(features: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``yhat``, ``yhat_type`` and ``model_name``. Return no rows if the bundle is inapplicable."""
    if not bundle.applicable:
        log.warning(
            "The model in use (bundle %s) can't be applied; nothing is scored.",
            bundle.bundle_id,
        )
    predictions = bundle.model.with_prediction(
        features, "yhat", lambda name: zero_filled(exactly(name).cast("double"))
    )
    metadata_cols = {
        "yhat_type": lit(bundle.yhat_type),
        "model_name": lit(bundle.model_name),
    }
    return predictions.withColumns(metadata_cols).filter(lit(bundle.applicable))


def _to_feature_coefficients(resolved_bundles: DataFrame) -> DataFrame:
    """Reparameterise each bundle as ``base`` plus the sum of ``(value - centre) * slope`` over all features.

    This lets one expression score every bundle, regardless of which inputs it lists, their order or duplicates.
    """

    def sum_over_inputs(term_fn: Callable[[Column, Column], Column]) -> Column:
        return aggregate(
            transform("inputs", term_fn), lit(0.0), lambda acc, term: acc + term
        )

    def get_centre(feature: Column) -> Column:
        return zeroifnull(
            get("means", array_position("inputs", feature).cast("int") - 1)
        )

    def unscale_weight(index: Column) -> Column:
        return get("weights", index) / get("scales", index)

    def compute_slope(feature: Column) -> Column:
        return sum_over_inputs(
            lambda name, index: when(name == feature, unscale_weight(index)).otherwise(
                0.0
            )
        )

    feature_names = lit(list(FEATURES))
    coefficient_cols = {
        "base": col("intercept")
        + sum_over_inputs(
            lambda name, index: (get_centre(name) - get("means", index))
            * unscale_weight(index)
        ),
        "centres": transform(feature_names, get_centre),
        "slopes": transform(feature_names, compute_slope),
    }
    return resolved_bundles.withColumns(coefficient_cols).drop(
        "inputs", *MODEL_COLUMNS.names
    )


def _yhat() -> Column:
    """Build the prediction expression for a feature row joined to a reparameterised bundle."""
    terms = (
        (zero_filled(name) - col("centres")[i]) * col("slopes")[i]
        for i, name in enumerate(FEATURES)
    )
    return sum(terms, col("base")).alias("yhat")


def score_with_all_bundles(features: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return one prediction per feature row and applicable bundle.

    Bundles are hashed into blocks of a few hundred, and each row is joined to every block. This scales to any
    number of bundles: blocks are broadcast if small enough, and distributed across tasks otherwise.
    Each ML pipeline is scored in a separate pass.
    """
    num_blocks = bundles.count() // _BUNDLES_PER_BLOCK + 1
    pipeline_bundles = load_pipeline_bundles(resolve_bundles(bundles))
    features = materialize(features) if pipeline_bundles else features
    linear_bundles = _to_feature_coefficients(
        resolve_bundles(bundles).filter("applicable AND pipeline_path IS NULL")
    )
    by_block = linear_bundles.groupBy(
        pmod(F.hash("bundle_id"), lit(num_blocks)).alias("block")
    )
    lookup = LookupTable(
        materialize(
            by_block.agg(collect_list(struct(*linear_bundles.columns)).alias("bundles"))
        ),
        ["block"],
    )
    replicated = features.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    joined = lookup.attach(
        replicated.repartition("block", "crypto") if num_blocks > 1 else replicated,
        spread_by=["crypto", "ts_utc"],
    )
    linear_scores = joined.select(*features.columns, inline("bundles")).select(
        "bundle_id",
        "crypto",
        "ts_utc",
        _yhat(),
        "yhat_type",
        "model_name",
        "used_fallback",
        "scaled",
    )
    unscaled = features.withColumns({"used_fallback": lit(False), "scaled": lit(False)})
    pipeline_scores = (
        score(unscaled, bundle).withColumn("bundle_id", lit(bundle.bundle_id))
        for bundle in pipeline_bundles
    )
    return union_all(linear_scores, *pipeline_scores).select(*linear_scores.columns)


def score_as_of(features: DataFrame, bundles: DataFrame) -> DataFrame:
    """Score each hourly row with the latest bundle as of its timestamp, with no fallback if it is inapplicable.

    The active bundle is resolved once per distinct hour, so each row is joined only to its own bundle.
    """
    effective_hour = floor_hour(
        timestamp_micros(unix_micros("saved_at") + (MICROS_PER_HOUR - 1))
    )
    saved_bundles = resolve_bundles(
        bundles.filter(col("saved_at").isNotNull())
    ).withColumn("ts_utc", effective_hour)
    bundle_changes = _to_feature_coefficients(
        last_per_key(saved_bundles, ["ts_utc"], ["saved_at", "bundle_id"])
    )
    hours = features.select(col("ts_utc").alias("hour")).distinct()
    # Both sides have at most one row per hour, so the as-of join can use a constant asset key.
    active_bundles = join_hourly_as_of(
        hours.withColumn("crypto", lit("")),
        "hour",
        bundle_changes.withColumn("crypto", lit("")),
    )
    active_bundles = (
        active_bundles.filter("applicable")
        .drop("crypto", "ts_utc")
        .withColumnRenamed("hour", "ts_utc")
    )
    active_bundles = materialize(active_bundles)
    pipeline_bundles = load_pipeline_bundles(
        resolve_bundles(bundles).join(active_bundles, "bundle_id", "left_semi")
    )
    joined = LookupTable(active_bundles, ["ts_utc"]).attach(
        features, spread_by=["crypto"]
    )
    joined = materialize(joined) if pipeline_bundles else joined
    pipeline_scores = (
        score(joined.filter(col("bundle_id") == bundle.bundle_id), bundle)
        for bundle in pipeline_bundles
    )
    scored = union_all(
        joined.filter("pipeline_path IS NULL").select("*", _yhat()), *pipeline_scores
    )
    return scored.select(
        "crypto", "ts_utc", "bundle_id", "yhat", "yhat_type", "model_name"
    )


def find_inapplicable_bundles(bundles: DataFrame) -> DataFrame:
    """Return the bundles that can't be applied, with their input and coefficient counts."""
    return (
        resolve_bundles(bundles)
        .filter(~col("applicable"))
        .select(
            "bundle_id",
            "model_name",
            size("inputs").alias("inputs"),
            size("weights").alias("coefficients"),
        )
    )


def compare_bundles(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Score the latest features with every saved model, and publish the inapplicable ones as ``skipped_bundles``."""
    ticks = load(spark, data_dir, "market_ticks")
    bundles = load(spark, data_dir, "model_bundles")
    if (
        skipped_count := Workspace(spark, output_dir)
        .publish("skipped_bundles", find_inapplicable_bundles(bundles))
        .count()
    ):
        log.warning(
            "%d bundles can't be applied; they are listed in %s/skipped_bundles.",
            skipped_count,
            output_dir,
        )
    return score_with_all_bundles(build_latest_features(ticks), bundles)


def all_bundles_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest features with every saved model for comparison."""
    return compare_bundles(spark, data_dir, create_scratch_folder(spark))


def point_in_time_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical predictions with the model that the live run would have loaded at each hour."""
    return score_as_of(
        build_feature_history(load(spark, data_dir, "market_ticks")),
        load(spark, data_dir, "model_bundles"),
    )
