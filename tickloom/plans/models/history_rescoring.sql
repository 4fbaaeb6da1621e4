-- uses: bundle_scores
SELECT crypto, ts_utc, yhat, yhat_type, model_name, filled_inputs FROM bundle_scores WHERE in_use
