"""Feature attribution using exact Shapley values, for any type of bundle.

Tree models have no coefficients to inspect, so each row is scored once for every subset of its inputs, with the
others set to their training means. An input's Shapley value is its mean marginal contribution over all input
orderings. The contributions and the baseline prediction (all inputs at their means) sum to the row's prediction.

Five inputs give 32 subsets, and all eight features give 256. Subsets are generated, scored and partially aggregated
in one stage, so only each feature row's partial sums are shuffled, on a key that includes its timestamp.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_get,
    col,
    explode,
    get,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tickloom.operators.frames import create_empty_df
from tickloom.plans.features.serving import build_latest_features
from tickloom.plans.models.bundles import Bundle, get_current_bundle
from tickloom.plans.models.scoring import zero_filled
from tickloom.schemas import DOUBLE, INT, TEXT, TIME, build_schema
from tickloom.sources.tables import load
from tickloom.sources.workspace import ASSET_TIME_KEY, Workspace

CONTRIBUTION_SCHEMA = build_schema(
    build_schema(
        crypto=TEXT, ts_utc=TIME, model_name=TEXT, yhat=DOUBLE, baseline_yhat=DOUBLE
    ),
    feature=TEXT,
    input_value=DOUBLE,
    contribution=DOUBLE,
    rank=INT,
)


def compute_feature_contributions(features: DataFrame, bundle: Bundle) -> DataFrame:
    """Return one row per feature row and model input, with its ``contribution`` to ``yhat - baseline_yhat``.

    ``rank`` is 1 for the largest absolute contribution; ties are broken by name. Null or infinite inputs are
    treated as 0, as in scoring, and the means default to 0 for a bundle without a scaler. Identical rows are
    deduplicated. The result is empty if the bundle is not applicable.
    """
    if not bundle.applicable:
        return create_empty_df(features.sparkSession, CONTRIBUTION_SCHEMA)
    means = dict(zip(bundle.model.inputs, bundle.model.means))
    names, num_subsets = list(means), 2 ** len(means)
    subset, yhat = col("subset"), col("yhat")
    # Indexed by subset size k: the probability that exactly k given inputs precede another in a random ordering.
    shapley_weights = lit(
        [1 / (len(names) * comb(len(names) - 1, k)) for k in range(len(names))]
    )

    def is_in_subset(name: str) -> Column:
        return bit_get(subset, lit(names.index(name))) == 1

    def mask_input(name: str) -> Column:
        return when(is_in_subset(name), col(name)).otherwise(means[name])

    def compute_contribution(name: str) -> Column:
        size = bit_count(subset)
        weight = when(is_in_subset(name), get(shapley_weights, size - 1)).otherwise(
            -get(shapley_weights, size)
        )
        contribution = avg(weight * yhat) * num_subsets
        return struct(
            (-F.abs(contribution)).alias("order"),
            lit(name).alias("feature"),
            col(name).alias("input_value"),
            contribution.alias("contribution"),
        )

    inputs_df = features.select(
        *ASSET_TIME_KEY,
        *(zero_filled(col(name).cast("double")).alias(name) for name in names),
    )
    subsets_df = inputs_df.withColumn(
        "subset", explode(sequence(lit(0), lit(num_subsets - 1)))
    )
    contributions_df = (
        bundle.model.with_prediction(subsets_df, "yhat", mask_input)
        .groupBy(*inputs_df.columns)
        .agg(
            max_by(yhat, subset).alias("yhat"),
            min_by(yhat, subset).alias("baseline_yhat"),
            sort_array(array(*map(compute_contribution, names))).alias("credits"),
        )
    )
    exploded_df = contributions_df.select(
        "*", posexplode("credits").alias("place", "credit")
    ).select("*", "credit.*")
    extra_cols = {"model_name": lit(bundle.model_name), "rank": col("place") + 1}
    return exploded_df.withColumns(extra_cols).select(*CONTRIBUTION_SCHEMA.names)


def explain_predictions(
    spark: SparkSession, model_dir: str, output_dir: str
) -> DataFrame:
    """Compute input contributions for the latest features and publish them as ``prediction_contributions``."""
    workspace = Workspace(spark, output_dir)
    bundle = get_current_bundle(load(spark, model_dir, "model_bundles"))
    contributions = compute_feature_contributions(
        workspace.features_latest.read(), bundle
    )
    return workspace.publish(
        "prediction_contributions", contributions, order=[*ASSET_TIME_KEY, "rank"]
    )


def prediction_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each asset's latest prediction to the current model's inputs."""
    features = build_latest_features(load(spark, data_dir, "market_ticks"))
    return compute_feature_contributions(
        features, get_current_bundle(load(spark, data_dir, "model_bundles"))
    )
