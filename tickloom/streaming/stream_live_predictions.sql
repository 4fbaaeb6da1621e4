-- uses: merged_history, merged_history_scores
SELECT crypto, ts_utc, price_usd, yhat, yhat_type, model_name
FROM merged_history_scores
SEMI JOIN (FROM merged_history WHERE fetch_id IS NOT NULL AND price_usd IS NOT NULL) USING (crypto, ts_utc)
