-- uses: asset_rows
WITH accepted AS (
    SELECT * FROM asset_rows
    WHERE isfinite(price_usd) AND ts_utc <= fetched_at_utc
    QUALIFY ts_utc + INTERVAL 2 HOUR >= max(ts_utc) OVER (ORDER BY seq)
)
SELECT crypto, ts_utc AS last_ts, arg_max(price_usd, seq) AS last_price,
       lead(ts_utc) OVER (PARTITION BY crypto ORDER BY ts_utc) AS resumed_ts
FROM accepted
GROUP BY crypto, ts_utc
QUALIFY coalesce(resumed_ts > ts_utc + INTERVAL 3 HOUR, true) AND ts_utc + INTERVAL 5 HOUR < max(ts_utc) OVER ()
