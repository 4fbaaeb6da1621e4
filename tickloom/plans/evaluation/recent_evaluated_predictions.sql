-- uses: track_record_series
SELECT crypto, (row_number() OVER (PARTITION BY crypto ORDER BY ts_utc DESC, seq DESC))::INTEGER AS list_no,
       ts_utc, yhat, actual_1h_ahead, error, model_name, yhat_type
FROM track_record_series
QUALIFY list_no <= 20
