-- uses: asset_prices
SELECT crypto, ts_utc, price_usd,
       lead(ts_utc) OVER series AS next_ts,
       lead(price_usd) OVER series / nullif(price_usd, 0) - 1 AS actual_1h_ahead
FROM asset_prices
WINDOW series AS (PARTITION BY crypto ORDER BY ts_utc)
