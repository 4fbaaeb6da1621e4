-- uses: bundle_terms, feature_vectors
-- Every hour scored by every applicable bundle.
SELECT bundle_id, crypto, ts_utc,
       intercept + sum(weight * (if(isfinite(vector[feature_no]), vector[feature_no], 0) - mean) / scale) AS yhat,
       yhat_type, model_name, used_fallback, scaled, in_use,
       (count(*) - count(*) FILTER (isfinite(vector[feature_no])))::INTEGER AS filled_inputs
FROM feature_vectors, bundle_terms
WHERE applicable
GROUP BY bundle_id, crypto, ts_utc, intercept, yhat_type, model_name, used_fallback, scaled, in_use
