-- uses: asset_rows
-- All ticks come in one batch, so only those from before 1970 are behind the watermark.
WITH timely AS (
    SELECT DISTINCT seq, crypto, ts_utc AS tick_ts, price_usd
    FROM asset_rows
    WHERE isfinite(price_usd) AND ts_utc <= fetched_at_utc AND epoch_us(ts_utc) > 0
)
SELECT crypto, date_trunc('hour', tick_ts) AS ts_utc, arg_min(price_usd, (tick_ts, seq)) AS open,
       max(price_usd) AS high, min(price_usd) AS low, arg_max(price_usd, (tick_ts, seq)) AS close, count(*) AS ticks
FROM timely
WHERE date_trunc('hour', tick_ts) + INTERVAL 3 HOUR <= (SELECT max(tick_ts) FROM timely)
GROUP BY ALL
