"""Registry of all queries with the signature ``query(spark, data_dir)``, keyed by name."""

from tickloom.plans.evaluation.backtest import signal_strategy_backtest
from tickloom.plans.evaluation.colocated import model_consensus_outcomes
from tickloom.plans.evaluation.comparison import (
    forecast_error_bands_approx,
    model_leaderboard,
    signal_strength_hit_rates,
)
from tickloom.plans.evaluation.outcomes import prediction_outcomes
from tickloom.plans.evaluation.track_record import (
    recent_evaluated_predictions,
    rolling_track_record,
    track_record_report,
    track_record_series,
)
from tickloom.plans.features.diagnostics import (
    reported_change_reconciliation,
    train_serve_skew,
)
from tickloom.plans.features.examples import feature_scaler_stats, training_set_build
from tickloom.plans.features.serving import (
    features_as_of_predictions,
    hourly_feature_history,
    live_features_build,
)
from tickloom.plans.installations.loading import (
    market_csv_load,
    news_csv_standardize,
    prediction_csv_load,
)
from tickloom.plans.installations.migration import installation_history_import
from tickloom.plans.installations.records import installation_track_records
from tickloom.plans.installations.status import status_badges, system_report
from tickloom.plans.market.backfill import (
    backfill_gap_repair,
    chart_point_rows,
    market_history_backfill,
)
from tickloom.plans.market.export import market_history_csv_export
from tickloom.plans.market.exposure import market_exposure_report
from tickloom.plans.market.ingest import market_snapshot_ingest, snapshot_payload_rows
from tickloom.plans.market.prices import (
    hourly_prices,
    latest_market_rows,
    realized_next_returns,
    return_quantiles_approx,
)
from tickloom.plans.market.quality import (
    asset_coverage,
    history_gap_report,
    market_tick_validation,
)
from tickloom.plans.market.quarantine import failed_fetch_quarantine
from tickloom.plans.market.recent import market_kpi_snapshot, price_history_window
from tickloom.plans.models.attribution import prediction_attribution
from tickloom.plans.models.drift import feature_drift_report
from tickloom.plans.models.forecast import recursive_return_forecast
from tickloom.plans.models.input_check import model_contract_check
from tickloom.plans.models.predictions import (
    history_rescoring,
    live_prediction_run,
    prediction_history_compact,
)
from tickloom.plans.models.promotion import model_challenge
from tickloom.plans.models.scoring import all_bundles_scoring, point_in_time_scoring
from tickloom.plans.models.training import (
    per_asset_ridge_models,
    return_model_train,
    ridge_time_split_fit,
)
from tickloom.plans.models.trees import tree_model_rollout
from tickloom.plans.models.validation import ridge_penalty_search, walk_forward_backtest
from tickloom.plans.news.browsing import (
    news_front_page,
    news_report,
    news_search_summary,
    opinionated_news_search,
    sentiment_histogram,
)
from tickloom.plans.news.entries import (
    distinct_links_approx,
    news_entry_cleaning,
    news_run_counters,
    news_unseen_entries,
)
from tickloom.plans.news.ingest import feed_document_items, news_feed_ingest
from tickloom.plans.news.link_screen import known_link_screen
from tickloom.plans.news.revision import news_deferred_scoring
from tickloom.plans.news.sentiment import (
    news_full_rule_sentiment,
    news_lexicon_sentiment,
    news_modifier_sentiment,
)
from tickloom.plans.news.tagging import news_asset_tags
from tickloom.plans.news.views import news_filtered_views
from tickloom.plans.reports.inventory import history_inventory
from tickloom.plans.reports.mood import asset_sentiment_summary, latest_batch_sentiment
from tickloom.plans.reports.overview import overview_display_cards, overview_report
from tickloom.plans.signals.experiments import (
    direction_classifier,
    forward_feature_selection,
    sentiment_added_value,
)
from tickloom.plans.signals.reactions import news_price_reaction, outlet_sentiment_skill
from tickloom.plans.signals.unified import (
    sentiment_bucket_returns,
    sentiment_lead_lag_correlation,
    unified_feature_set,
)
from tickloom.plans.workflows.handoff import live_outputs_csv_handoff
from tickloom.plans.workflows.live import cold_start_bootstrap, hourly_live_cycle
from tickloom.plans.workflows.run_status import run_status_report
from tickloom.streaming.bars import stream_price_bars
from tickloom.streaming.late_ticks import stream_late_tick_audit
from tickloom.streaming.market import (
    stream_closed_hours,
    stream_hourly_prices,
    stream_market_upsert,
    stream_rolling_features,
)
from tickloom.streaming.news import stream_news_ingest, stream_sentiment_windows
from tickloom.streaming.outcomes import stream_prediction_outcomes
from tickloom.streaming.predictions import stream_live_predictions
from tickloom.streaming.stale_prices import stream_stale_price_alerts

QUERIES = {
    query.__name__: query
    for query in (
        model_leaderboard,
        forecast_error_bands_approx,
        signal_strength_hit_rates,
        prediction_outcomes,
        model_consensus_outcomes,
        track_record_report,
        track_record_series,
        recent_evaluated_predictions,
        rolling_track_record,
        signal_strategy_backtest,
        train_serve_skew,
        reported_change_reconciliation,
        training_set_build,
        feature_scaler_stats,
        hourly_feature_history,
        live_features_build,
        features_as_of_predictions,
        market_csv_load,
        prediction_csv_load,
        news_csv_standardize,
        installation_track_records,
        installation_history_import,
        status_badges,
        system_report,
        chart_point_rows,
        market_history_backfill,
        backfill_gap_repair,
        market_history_csv_export,
        snapshot_payload_rows,
        market_snapshot_ingest,
        hourly_prices,
        latest_market_rows,
        realized_next_returns,
        return_quantiles_approx,
        market_tick_validation,
        asset_coverage,
        history_gap_report,
        failed_fetch_quarantine,
        price_history_window,
        market_kpi_snapshot,
        market_exposure_report,
        feature_drift_report,
        recursive_return_forecast,
        model_contract_check,
        live_prediction_run,
        history_rescoring,
        prediction_history_compact,
        all_bundles_scoring,
        point_in_time_scoring,
        return_model_train,
        ridge_time_split_fit,
        per_asset_ridge_models,
        tree_model_rollout,
        model_challenge,
        prediction_attribution,
        ridge_penalty_search,
        walk_forward_backtest,
        news_report,
        sentiment_histogram,
        opinionated_news_search,
        news_front_page,
        news_search_summary,
        news_filtered_views,
        news_entry_cleaning,
        news_unseen_entries,
        news_run_counters,
        distinct_links_approx,
        feed_document_items,
        news_feed_ingest,
        news_deferred_scoring,
        known_link_screen,
        news_lexicon_sentiment,
        news_modifier_sentiment,
        news_full_rule_sentiment,
        news_asset_tags,
        history_inventory,
        asset_sentiment_summary,
        latest_batch_sentiment,
        overview_report,
        overview_display_cards,
        sentiment_added_value,
        forward_feature_selection,
        direction_classifier,
        news_price_reaction,
        outlet_sentiment_skill,
        unified_feature_set,
        sentiment_lead_lag_correlation,
        sentiment_bucket_returns,
        hourly_live_cycle,
        cold_start_bootstrap,
        run_status_report,
        live_outputs_csv_handoff,
        stream_late_tick_audit,
        stream_market_upsert,
        stream_hourly_prices,
        stream_closed_hours,
        stream_stale_price_alerts,
        stream_price_bars,
        stream_rolling_features,
        stream_news_ingest,
        stream_sentiment_windows,
        stream_prediction_outcomes,
        stream_live_predictions,
    )
}
