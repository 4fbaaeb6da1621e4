-- uses: bundle_scores, live_features_build
SELECT * EXCLUDE (in_use, filled_inputs) FROM bundle_scores SEMI JOIN live_features_build USING (crypto, ts_utc)
