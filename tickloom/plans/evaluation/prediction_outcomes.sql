-- uses: asset_predictions, realized_next_returns
SELECT crypto, ts_utc, model_name, yhat_type, seq, yhat, actual_1h_ahead,
       yhat - actual_1h_ahead AS error,
       if(yhat IS NULL OR actual_1h_ahead IS NULL, NULL,
          (yhat > 0 AND actual_1h_ahead > 0) OR (yhat < 0 AND actual_1h_ahead < 0)) AS direction_hit
FROM asset_predictions LEFT JOIN realized_next_returns USING (crypto, ts_utc)
QUALIFY row_number() OVER (PARTITION BY crypto, ts_utc, model_name, yhat_type ORDER BY seq DESC) = 1
