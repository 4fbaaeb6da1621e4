-- The whole closing row of each symbol and hour.
SELECT date_trunc('hour', ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS ts_utc, ts_utc AS tick_ts, * EXCLUDE (ts_utc)
FROM market_ticks AS tick
WHERE crypto IS NOT NULL AND tick.ts_utc IS NOT NULL AND isfinite(price_usd)
QUALIFY row_number()
    OVER (PARTITION BY crypto, floor(epoch(tick.ts_utc) / 3600) ORDER BY tick.ts_utc DESC, seq DESC) = 1
