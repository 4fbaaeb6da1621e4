-- uses: hourly_feature_history
SELECT targets.crypto, targets.ts_utc AS target_ts, features.ts_utc AS feature_ts,
       floor((epoch(targets.ts_utc) - epoch(features.ts_utc)) / 3600)::BIGINT AS hours_stale,
       features.* EXCLUDE (ts_utc, crypto)
FROM (SELECT DISTINCT crypto, ts_utc FROM prediction_log) AS targets
ASOF JOIN hourly_feature_history AS features ON targets.crypto = features.crypto AND targets.ts_utc >= features.ts_utc
