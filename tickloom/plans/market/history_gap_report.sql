-- uses: hourly_series
SELECT crypto,
       ts_utc + INTERVAL 1 HOUR AS gap_start,
       lead(ts_utc) OVER series - INTERVAL 1 HOUR AS gap_end,
       ((epoch(lead(ts_utc) OVER series) - epoch(ts_utc)) / 3600 - 1)::BIGINT AS missing_hours,
       lead(price_usd) OVER series / nullif(price_usd, 0) - 1 AS return_across
FROM hourly_series
WINDOW series AS (PARTITION BY crypto ORDER BY ts_utc)
QUALIFY missing_hours > 0
