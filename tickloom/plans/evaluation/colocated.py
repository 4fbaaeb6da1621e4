"""Co-bucketed prediction and realised return tables, for analyses that repeatedly join the full histories.

Both are bucketed by asset *and* timestamp. A prediction is stored in the same bucket as its return, so the
join needs no shuffle, and even an asset with a third of all rows is distributed across every bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tickloom.plans.evaluation.outcomes import clean_predictions, join_actuals
from tickloom.plans.market.prices import realized_next_returns
from tickloom.plans.models.predictions import last_logged
from tickloom.session import run_concurrently
from tickloom.sources.bucketed import BucketedTable
from tickloom.sources.files import Location
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import load
from tickloom.sources.workspace import ASSET_TIME_KEY


def colocated_tables(
    spark: SparkSession, base_dir: str
) -> tuple[BucketedTable, BucketedTable]:
    """Return the tables of deduplicated predictions and realised returns written by ``colocate_histories``."""
    root = Location(spark, base_dir) / "colocated"
    return BucketedTable(root / "predictions", ASSET_TIME_KEY), BucketedTable(
        root / "returns", ASSET_TIME_KEY
    )


def colocate_histories(
    spark: SparkSession, data_dir: str, output_dir: str, buckets: int | None = None
) -> None:
    """Write all predictions and realised returns to matching buckets, by default one per shuffle partition."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    predictions, returns = colocated_tables(spark, output_dir)
    run_concurrently(
        spark,
        lambda: predictions.replace(
            last_logged(clean_predictions(load(spark, data_dir, "prediction_log"))),
            buckets,
        ),
        lambda: returns.replace(realized_next_returns(spark, data_dir), buckets),
    )


def colocated_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every stored prediction with its realised return, error and direction hit, without a shuffle."""
    predictions, returns = colocated_tables(spark, output_dir)
    return join_actuals(predictions.read(), returns.read().hint("merge"))


def consensus_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute the mean prediction, its outcome and model agreement per asset and timestamp, without a shuffle.

    ``unanimous`` is true if all predictions are positive or all are negative. ``spread`` is the maximum minus the minimum.
    """
    predictions, returns = colocated_tables(spark, output_dir)
    consensus = (
        predictions.read()
        .dropna(subset="yhat")
        .groupBy(*ASSET_TIME_KEY)
        .agg(
            count("*").alias("predictions"),
            ((F.min("yhat") > 0) | (F.max("yhat") < 0)).alias("unanimous"),
            (F.max("yhat") - F.min("yhat")).alias("spread"),
            # Round off floating-point error so predictions that cancel out average to zero in any summation order.
            F.round(avg("yhat"), 15).alias("yhat"),
        )
    )
    return join_actuals(consensus, returns.read().hint("merge"))


def model_consensus_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus prediction across all models, and its outcome, for each asset and timestamp."""
    output_dir = create_scratch_folder(spark)
    colocate_histories(spark, data_dir, output_dir)
    return consensus_outcomes(spark, output_dir)
