"""Explicit schemas for the landed and published tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


MARKET_NUMERIC_COLUMNS = (
    "price_usd",
    "mktcap_usd",
    "volume_24h_usd",
    "pct_change_1h",
    "pct_change_24h",
)
FEATURES = (
    "price_usd",
    "return_1h",
    "return_24h",
    "ma_3",
    "ma_6",
    "ma_24",
    "vol_6",
    "vol_24",
)

MARKET_ROW_SCHEMA = build_schema(
    ts_utc=TIME,
    crypto=TEXT,
    **dict.fromkeys(MARKET_NUMERIC_COLUMNS, DOUBLE),
    source=TEXT,
    fetched_at_utc=TIME,
)
FEATURE_ROW_SCHEMA = build_schema(
    ts_utc=TIME, crypto=TEXT, **dict.fromkeys(FEATURES, DOUBLE)
)
PREDICTION_SCHEMA = build_schema(
    ts_utc=TIME, crypto=TEXT, yhat=DOUBLE, yhat_type=TEXT, model_name=TEXT
)
LIVE_PREDICTION_SCHEMA = build_schema(
    crypto=TEXT,
    ts_utc=TIME,
    price_usd=DOUBLE,
    yhat=DOUBLE,
    yhat_type=TEXT,
    model_name=TEXT,
)
NEWS_ITEM_SCHEMA = build_schema(
    ts_utc=TIME,
    source=TEXT,
    crypto=TEXT,
    title=TEXT,
    link=TEXT,
    sentiment=DOUBLE,
    id=TEXT,
)
POLLED_NEWS_ITEM_SCHEMA = build_schema(
    build_schema(poll_id=LONG, item_no=INT), NEWS_ITEM_SCHEMA
)
BAD_PAYLOAD_SCHEMA = build_schema(
    kind=TEXT,
    landed_id=LONG,
    landed_at=TIME,
    source=TEXT,
    reason=TEXT,
    http_status=INT,
    body=TEXT,
)

# Log rows are numbered in arrival order; rows with the same ``seq`` are duplicates.
ARRIVAL_SCHEMA = build_schema(seq=LONG)

FETCHED_TICK_SCHEMA = build_schema(
    ARRIVAL_SCHEMA, crypto=TEXT, ts_utc=TIME, price_usd=DOUBLE, fetched_at_utc=TIME
)

# Lineage columns for published rows. Every writer stores them so that row ordering is preserved across writers.
MARKET_ORIGIN_SCHEMA = build_schema(ARRIVAL_SCHEMA, fetch_id=LONG)
NEWS_ORIGIN_SCHEMA = build_schema(
    ARRIVAL_SCHEMA,
    entry_id=LONG,
    poll_id=LONG,
    item_no=INT,
    earlier_seq=LONG,
    scored_later=BOOLEAN,
)

BUNDLE_SCHEMA = build_schema(
    bundle_id=LONG,
    model_name=TEXT,
    target=TEXT,
    features=ArrayType(TEXT),
    feature_cols=ArrayType(TEXT),
    scaler=build_schema(means=ArrayType(DOUBLE), scales=ArrayType(DOUBLE)),
    coefficients=ArrayType(DOUBLE),
    intercept=DOUBLE,
    pipeline_path=TEXT,
    saved_at=TIME,
    test_metrics=build_schema(
        mae=DOUBLE, rmse=DOUBLE, r2=DOUBLE, n_train=LONG, n_test=LONG
    ),
)

INPUT_SCHEMAS = {
    "assets": build_schema(crypto=TEXT, coin_id=TEXT),
    "chart_payloads": build_schema(
        payload_id=LONG,
        coin_id=TEXT,
        span_days=INT,
        fetched_at_utc=TIME,
        source=TEXT,
        body=TEXT,
    ),
    "feed_documents": build_schema(poll_id=LONG, run_ts=TIME, source=TEXT, body=TEXT),
    "feed_entries": build_schema(
        entry_id=LONG, run_ts=TIME, source=TEXT, title=TEXT, link=TEXT, summary=TEXT
    ),
    "live_files": build_schema(file_id=LONG, folder=TEXT, file_name=TEXT, body=TEXT),
    "market_latest": build_schema(ARRIVAL_SCHEMA, MARKET_ROW_SCHEMA),
    "market_ticks": build_schema(ARRIVAL_SCHEMA, MARKET_ROW_SCHEMA),
    "model_bundles": BUNDLE_SCHEMA,
    "news_history": build_schema(ARRIVAL_SCHEMA, NEWS_ITEM_SCHEMA),
    "prediction_log": build_schema(ARRIVAL_SCHEMA, PREDICTION_SCHEMA),
    "predictions_latest": build_schema(ARRIVAL_SCHEMA, PREDICTION_SCHEMA),
    "price_snapshots": build_schema(
        fetch_id=LONG,
        fetched_at_utc=TIME,
        source=TEXT,
        cryptos=ArrayType(TEXT),
        http_status=INT,
        body=TEXT,
    ),
    "sentiment_lexicon": build_schema(word=TEXT, valence=DOUBLE, modifier=TEXT),
    "sentiment_phrases": build_schema(phrase=TEXT, kind=TEXT, valence=DOUBLE),
    "tag_patterns": build_schema(rule_id=LONG, crypto=TEXT, pattern=TEXT),
    "tag_rules": build_schema(rule_id=LONG, crypto=TEXT, keyword=TEXT),
}
