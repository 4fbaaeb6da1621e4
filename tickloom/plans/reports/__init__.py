"""Overview reports that combine market data, forecasts and sentiment in one row per asset."""
