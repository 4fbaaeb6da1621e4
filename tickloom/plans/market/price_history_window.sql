-- uses: asset_prices
SELECT crypto, ts_utc, price_usd,
       price_usd / nullif(lag(price_usd) OVER (PARTITION BY crypto ORDER BY ts_utc), 0) - 1 AS return_1h
FROM (FROM asset_prices QUALIFY ts_utc >= max(ts_utc) OVER (PARTITION BY crypto) - INTERVAL 72 HOURS)
