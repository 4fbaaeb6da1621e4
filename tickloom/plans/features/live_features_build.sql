-- uses: hourly_feature_history
SELECT features.*
FROM (FROM market_ticks QUALIFY row_number() OVER (PARTITION BY crypto ORDER BY seq DESC) = 1) AS latest
ASOF JOIN hourly_feature_history AS features ON latest.crypto = features.crypto AND latest.ts_utc >= features.ts_utc
WHERE isfinite(latest.price_usd)
