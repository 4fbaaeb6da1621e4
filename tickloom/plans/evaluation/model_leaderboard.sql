-- uses: prediction_outcomes
SELECT model_name, yhat_type, count(*) AS predictions, count(error) AS evaluated,
       avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse,
       avg(error) AS bias,
       if(min(actual) < max(actual), 1 - sum(error * error) / (count(actual) * var_pop(actual)), NULL) AS r2,
       avg(direction_hit::DOUBLE) AS hit_rate,
       avg(abs(actual)) AS zero_mae
FROM (SELECT *, if(error IS NULL, NULL, actual_1h_ahead) AS actual FROM prediction_outcomes)
GROUP BY model_name, yhat_type
