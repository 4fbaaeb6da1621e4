-- uses: prediction_outcomes
SELECT *, yhat - actual_1h_ahead AS error, sign(yhat) * sign(actual_1h_ahead) > 0 AS direction_hit
FROM (
    SELECT crypto, ts_utc, count(*) AS predictions, min(yhat) > 0 OR max(yhat) < 0 AS unanimous,
           max(yhat) - min(yhat) AS spread, round(avg(yhat), 15) AS yhat, any_value(actual_1h_ahead) AS actual_1h_ahead
    FROM prediction_outcomes
    WHERE yhat IS NOT NULL
    GROUP BY crypto, ts_utc
)
