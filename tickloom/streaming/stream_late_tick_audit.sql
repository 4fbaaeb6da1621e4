SELECT *, (epoch_us(newest_seen) - epoch_us(ts_utc)) / 3.6e9 AS hours_late
FROM (
    SELECT *, max(ts_utc)
        OVER (PARTITION BY crypto ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM (SELECT DISTINCT seq, crypto, ts_utc, source FROM market_ticks WHERE crypto IS NOT NULL AND ts_utc IS NOT NULL)
)
WHERE ts_utc < newest_seen - INTERVAL 2 HOURS
