-- uses: asset_rows
SELECT crypto, ts_utc, arg_max(price_usd, seq) AS price_usd
FROM asset_rows
WHERE ts_utc IS NOT NULL AND isfinite(price_usd)
GROUP BY crypto, ts_utc
