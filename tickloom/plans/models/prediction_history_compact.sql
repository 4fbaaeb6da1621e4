SELECT ts_utc, crypto, model_name, yhat_type,
       max(seq) AS seq,
       last(if(isfinite(yhat), yhat, NULL) ORDER BY prediction_log.seq) AS yhat,
       count(DISTINCT seq) AS versions
FROM prediction_log
GROUP BY ts_utc, crypto, model_name, yhat_type
