"""Streaming evaluation of predictions as actual prices arrive.

A stream-stream join won't work here: a prediction can wait indefinitely, and a late price changes which
price comes next, so outcomes have to be retracted. Both streams are upserted into tables instead.
Metrics are aggregated per asset, model and day, and each batch recomputes only the affected aggregates.
The resulting deltas are applied to the running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import floor_day
from tickloom.operators.frames import conform_to_schema, union_all
from tickloom.operators.series import deduplicate_ticks
from tickloom.operators.skew import find_hot_keys
from tickloom.plans.evaluation.outcomes import clean_predictions, join_actuals
from tickloom.plans.market.prices import clean_asset_ticks, compute_forward_returns
from tickloom.plans.models.predictions import last_logged
from tickloom.schemas import (
    ARRIVAL_SCHEMA,
    DOUBLE,
    LONG,
    PREDICTION_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from tickloom.session import run_concurrently
from tickloom.sources.published import CommitMarker, Table
from tickloom.sources.scratch import computed_once, create_scratch_folder
from tickloom.sources.workspace import Workspace
from tickloom.streaming.day_index import DayIndex
from tickloom.streaming.runner import (
    with_cached_batch,
    read_stream,
    start_foreach_batch,
)

_COUNT_COLUMNS = ("evaluated", "unevaluated", "hits")
_OUTCOME_COUNTS_SCHEMA = build_schema(
    crypto=TEXT, model_name=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


def record_table(workspace: Workspace) -> Table:
    """Return the table of cumulative evaluation metrics per asset and model."""
    return workspace.keyed(
        "model_record", build_schema(_OUTCOME_COUNTS_SCHEMA, mae=DOUBLE)
    )


def _aggregate_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy(
        "crypto", "model_name", floor_day("ts_utc").alias("ts_utc")
    ).agg(
        count("error").alias("evaluated"),
        count_if(col("error").isNull()).alias("unevaluated"),
        count_if("direction_hit").alias("hits"),
        F.sum(F.abs("error")).alias("absolute_error"),
    )


def _update_totals(
    totals_df: DataFrame, stale_df: DataFrame, recomputed_df: DataFrame
) -> DataFrame:
    """Subtract the stale daily aggregates from the running totals and add the recomputed ones."""
    current_totals = totals_df.withColumn(
        "absolute_error", col("mae") * col("evaluated")
    )
    retractions_df = stale_df.withColumns(
        {name: -col(name) for name in (*_COUNT_COLUMNS, "absolute_error")}
    )
    return (
        union_all(current_totals, retractions_df, recomputed_df)
        .groupBy("crypto", "model_name")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            try_divide(F.abs(F.sum("absolute_error")), F.sum("evaluated")).alias("mae"),
        )
    )


def start_prediction_outcomes(
    log: DataFrame, ticks: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains metrics per asset and model. Predictions and prices can arrive in any order."""
    spark = log.sparkSession
    workspace = Workspace(spark, output_dir)
    price_table = workspace.history(
        "state/outcome_prices",
        build_schema(ARRIVAL_SCHEMA, crypto=TEXT, ts_utc=TIME, price_usd=DOUBLE),
    )
    prediction_table = workspace.history(
        "state/outcome_predictions", build_schema(ARRIVAL_SCHEMA, PREDICTION_SCHEMA)
    )
    daily_table = workspace.history(
        "state/daily_record",
        build_schema(_OUTCOME_COUNTS_SCHEMA, ts_utc=TIME, absolute_error=DOUBLE),
    )
    day_index = DayIndex(workspace, "outcome_days", price_table, after=1)
    totals_table = record_table(workspace)

    def merge_prices(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return deduplicate_ticks(existing_df.unionByName(incoming_df))

    def merge_predictions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return last_logged(existing_df.unionByName(incoming_df))

    def process_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        is_price = col("price_usd").isNotNull()
        run_concurrently(
            spark,
            lambda: price_table.upsert(
                conform_to_schema(batch_df.filter(is_price), price_table.schema),
                merge_prices,
                mark=mark,
            ),
            lambda: prediction_table.upsert(
                conform_to_schema(batch_df.filter(~is_price), prediction_table.schema),
                merge_predictions,
                mark=mark,
            ),
        )
        with day_index.scope(batch_df) as scope:
            prices_df, predictions_df = run_concurrently(
                spark,
                lambda: scope.context(price_table),
                lambda: scope.context(prediction_table),
            )
            returns_df = compute_forward_returns(
                prices_df, find_hot_keys(prices_df), use_scratch=False
            )
            with computed_once(
                scope.affected(
                    _aggregate_daily_outcomes(join_actuals(predictions_df, returns_df))
                )
            ) as (recomputed_df, _):
                # Update the totals first, while the daily table still holds the stale aggregates to subtract.
                partitions = totals_table.parts_of(scope.assets)
                totals_table.replace(
                    _update_totals(
                        totals_table.read(partitions),
                        scope.outdated(daily_table),
                        recomputed_df,
                    ),
                    partitions,
                    mark,
                )
                scope.replace(daily_table, recomputed_df, mark)

    combined_df = union_all(clean_predictions(log), clean_asset_ticks(ticks))
    return start_foreach_batch(
        combined_df,
        with_cached_batch(process_batch),
        output_dir,
        "prediction_outcomes",
        every,
    )


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all predictions and ticks and return the evaluation metrics per asset and model."""
    output_dir = create_scratch_folder(spark)
    prediction_log = read_stream(spark, data_dir, "prediction_log")
    ticks = read_stream(spark, data_dir, "market_ticks")
    start_prediction_outcomes(prediction_log, ticks, output_dir).awaitTermination()
    return record_table(Workspace(spark, output_dir)).read()
