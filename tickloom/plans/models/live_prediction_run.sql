-- uses: all_bundles_scoring, prediction_history_compact
FROM (
    SELECT ts_utc, crypto, if(isfinite(yhat), yhat, NULL) AS yhat, yhat_type, model_name, true AS is_new
    FROM all_bundles_scoring WHERE bundle_id = (SELECT max(bundle_id) FROM model_bundles)
    UNION ALL
    SELECT ts_utc, crypto, yhat, yhat_type, model_name, false FROM prediction_history_compact
)
QUALIFY row_number() OVER (PARTITION BY ts_utc, crypto, model_name, yhat_type ORDER BY is_new DESC) = 1
