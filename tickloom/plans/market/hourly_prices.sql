SELECT crypto,
       date_trunc('hour', ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS ts_utc,
       last(price_usd ORDER BY tick.ts_utc, seq) AS price_usd,
       count(DISTINCT seq) AS ticks
FROM market_ticks AS tick
WHERE crypto IS NOT NULL AND tick.ts_utc IS NOT NULL AND isfinite(tick.price_usd)
GROUP BY 1, 2
