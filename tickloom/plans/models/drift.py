"""Feature drift monitoring: compare the current model's serving inputs with its training distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
    struct,
)

from tickloom.functions.numbers import fraction_where
from tickloom.functions.times import utc_date
from tickloom.plans.features.serving import build_feature_history
from tickloom.plans.models.bundles import Model, get_current_bundle
from tickloom.sources.tables import load

OUTLIER_Z = 3


def compute_daily_drift(features: DataFrame, model: Model) -> DataFrame:
    """Compute null counts and z-score statistics per UTC day and input, using the model's means and scales."""

    def standardize(index: int, name: str) -> Column:
        return struct(
            lit(index + 1),
            lit(name),
            (col(name) - model.means[index]) / model.scales[index],
        )

    z_scores = array(
        *(standardize(index, name) for index, name in enumerate(model.inputs))
    )
    return (
        features.select(
            utc_date("ts_utc").alias("utc_date"),
            inline(
                z_scores.cast(
                    "array<struct<input_no: int, feature: string, z: double>>"
                )
            ),
        )
        .groupBy("utc_date", "input_no", "feature")
        .agg(
            count("*").alias("feature_rows"),
            count_if(col("z").isNull()).alias("missing"),
            avg("z").alias("mean_z"),
            stddev_pop("z").alias("std_z"),
            fraction_where(F.abs("z") > OUTLIER_Z).alias("beyond_3_share"),
        )
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily drift of the serving inputs from the current model's saved means and scales."""
    model = get_current_bundle(load(spark, data_dir, "model_bundles")).model
    return compute_daily_drift(
        build_feature_history(load(spark, data_dir, "market_ticks")), model
    )
