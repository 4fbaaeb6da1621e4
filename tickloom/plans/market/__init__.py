"""Market history ingestion, backfill, price series, data quality and export."""
