-- uses: market_kpi_snapshot, live_features_build, asset_predictions, latest_batch_sentiment
SELECT crypto, latest_ts, latest_price, last_return, recent_vol, ma_6, vol_6,
       newest.ts_utc AS prediction_ts, yhat, yhat_type, model_name,
       CASE sign(yhat) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' WHEN 0 THEN 'FLAT' END AS direction,
       CASE WHEN yhat IS NULL OR coalesce(recent_vol, 0) = 0 OR abs(yhat) / recent_vol < 0.25 THEN 'Low'
            WHEN abs(yhat) / recent_vol < 0.75 THEN 'Medium' ELSE 'High' END AS strength,
       news_count, sentiment_score, sentiment_index, bucket
FROM market_kpi_snapshot
LEFT JOIN live_features_build USING (crypto)
LEFT JOIN (
    FROM asset_predictions QUALIFY row_number() OVER (PARTITION BY crypto ORDER BY ts_utc DESC, seq DESC) = 1
) AS newest USING (crypto)
LEFT JOIN latest_batch_sentiment USING (crypto)
