-- uses: stream_hourly_prices
-- For ticks that all come in one batch, so that none is refused.
FROM stream_hourly_prices
QUALIFY ts_utc + INTERVAL 3 HOURS <= max(tick_ts) OVER (PARTITION BY crypto)
