-- uses: prediction_outcomes
SELECT crypto, model_name, yhat_type, ts_utc,
       count(*) OVER recent AS evaluated,
       avg(direction_hit::DOUBLE) OVER recent AS hit_rate,
       avg(abs(error)) OVER recent AS mae
FROM prediction_outcomes
WHERE error IS NOT NULL
WINDOW recent AS (PARTITION BY crypto, model_name, yhat_type ORDER BY ts_utc RANGE INTERVAL 72 HOURS PRECEDING)
