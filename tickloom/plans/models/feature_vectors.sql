-- uses: hourly_feature_history
SELECT crypto, ts_utc, [price_usd, return_1h, return_24h, ma_3, ma_6, ma_24, vol_6, vol_24] AS vector
FROM hourly_feature_history
