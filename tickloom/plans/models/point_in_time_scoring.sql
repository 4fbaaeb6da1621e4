-- uses: bundle_scores
SELECT crypto, ts_utc, bundle_id, yhat, yhat_type, model_name
FROM bundle_scores
WHERE bundle_id = (SELECT last(bundle_id ORDER BY saved_at, bundle_id) FROM model_bundles WHERE saved_at <= ts_utc)
