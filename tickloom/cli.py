"""Command-line interface: ``python -m tickloom COMMAND --help``.

Each command's options are generated from its function's signature, and its help text from the docstring.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.catalog import QUERIES
from tickloom.plans.evaluation.colocated import (
    colocate_histories,
    colocated_outcomes,
    consensus_outcomes,
)
from tickloom.plans.features.serving import build_features
from tickloom.plans.installations.migration import import_installations
from tickloom.plans.market.backfill import backfill_history, repair_gaps
from tickloom.plans.market.export import export_history
from tickloom.plans.market.exposure import report_exposure
from tickloom.plans.market.ingest import ingest_snapshots
from tickloom.plans.market.quality import validate_ticks
from tickloom.plans.market.quarantine import quarantine_payloads
from tickloom.plans.models.attribution import explain_predictions
from tickloom.plans.models.external import score_feature_table
from tickloom.plans.models.input_check import check_feature_table
from tickloom.plans.models.predictions import (
    compact_predictions,
    predict,
    rescore_history,
)
from tickloom.plans.models.promotion import challenge_model, restore_model
from tickloom.plans.models.scoring import compare_bundles
from tickloom.plans.models.training import (
    NotEnoughExamples,
    Training,
    train_asset_models,
    train_model,
)
from tickloom.plans.models.trees import roll_out_trees, train_tree_model
from tickloom.plans.news.ingest import ingest_feeds
from tickloom.plans.news.link_screen import screen_links
from tickloom.plans.news.revision import retag_news, score_unscored_news
from tickloom.plans.news.views import list_news, summarize_news
from tickloom.plans.signals.experiments import train_direction_model
from tickloom.plans.signals.unified import build_unified_features
from tickloom.plans.workflows.handoff import export_outputs
from tickloom.plans.workflows.live import bootstrap, run_all_stages, run_cycle
from tickloom.plans.workflows.run_status import report_stages
from tickloom.session import build_session
from tickloom.streaming.bars import start_price_bars
from tickloom.streaming.intake import start_file_intake, take_in_files
from tickloom.streaming.late_ticks import start_late_tick_audit
from tickloom.streaming.market import (
    start_closed_hours,
    start_hourly_prices,
    start_market_upsert,
    start_rolling_features,
)
from tickloom.streaming.news import start_news_ingest, start_sentiment_windows
from tickloom.streaming.outcomes import start_prediction_outcomes
from tickloom.streaming.predictions import start_live_predictions
from tickloom.streaming.runner import read_stream
from tickloom.streaming.stale_prices import start_stale_price_alerts

JOBS = (
    bootstrap,
    run_cycle,
    run_all_stages,
    report_stages,
    export_outputs,
    import_installations,
    take_in_files,
    ingest_snapshots,
    backfill_history,
    repair_gaps,
    validate_ticks,
    quarantine_payloads,
    export_history,
    report_exposure,
    build_features,
    build_unified_features,
    train_model,
    train_tree_model,
    roll_out_trees,
    challenge_model,
    restore_model,
    train_asset_models,
    train_direction_model,
    check_feature_table,
    predict,
    explain_predictions,
    score_feature_table,
    compare_bundles,
    rescore_history,
    compact_predictions,
    colocate_histories,
    colocated_outcomes,
    consensus_outcomes,
    ingest_feeds,
    score_unscored_news,
    retag_news,
    screen_links,
    list_news,
    summarize_news,
    start_file_intake,
    start_market_upsert,
    start_hourly_prices,
    start_closed_hours,
    start_rolling_features,
    start_late_tick_audit,
    start_price_bars,
    start_stale_price_alerts,
    start_live_predictions,
    start_prediction_outcomes,
    start_news_ingest,
    start_sentiment_windows,
)

# Maps each stream parameter of the ``start_*`` functions to its source table.
STREAMED_TABLES = {
    "ticks": "market_ticks",
    "log": "prediction_log",
    "snapshots": "price_snapshots",
    "entries": "feed_entries",
    "news": "news_history",
}

_NUMBER_TYPES = {"int": int, "float": float}


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(function=function)
    parameters = inspect.signature(function).parameters
    if parameters.keys() & STREAMED_TABLES:
        parser.add_argument(
            "--input-dir",
            required=True,
            help="the folder whose tables are read as streams",
        )
        parser.add_argument("--files-per-batch", type=int)
    for parameter in parameters.values():
        if parameter.name == "spark" or parameter.name in STREAMED_TABLES:
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        type_name = parameter.annotation.removesuffix(" | None")
        if parameter.default is parameter.empty:
            parser.add_argument(option, required=True)
        elif type_name == "bool":
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            arg_type = _NUMBER_TYPES.get(type_name, str)
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job and ``query NAME`` for each query."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market features, forecasts and news sentiment."
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_subparsers = subparsers.add_parser(
        "query", help="Run a query."
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        query_parser = _add_command(query_subparsers, name, query)
        query_parser.add_argument(
            "--save-to",
            help="a new folder for the whole result; without it, 20 rows are shown",
        )
        query_parser.add_argument(
            "--save-as", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser


def _run_command(spark: SparkSession, options: argparse.Namespace) -> object:
    def resolve_argument(name: str) -> object:
        if name in STREAMED_TABLES:
            return read_stream(
                spark, options.input_dir, STREAMED_TABLES[name], options.files_per_batch
            )
        return spark if name == "spark" else getattr(options, name)

    return options.function(
        **{
            name: resolve_argument(name)
            for name in inspect.signature(options.function).parameters
        }
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the job can't start or reports that it failed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        result = _run_command(build_session(options.master), options)
    except (FileNotFoundError, NotEnoughExamples, ValueError) as exc:
        print(f"tickloom: {exc}", file=sys.stderr)
        return 1

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif getattr(options, "save_to", None):
        result.write.save(options.save_to, options.save_as, header=True, escape='"')
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, Training):
        print(json.dumps(result.metrics))
    elif result is not None:
        print(json.dumps(result))
        return 0 if result.get("ok", True) else 1
    return 0
