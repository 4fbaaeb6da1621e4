-- uses: prediction_outcomes
WITH traded AS (
    SELECT *, sign(yhat) * actual_1h_ahead AS gain,
           abs(sign(yhat) - coalesce(sign(lag(yhat) OVER series), 0)) AS change,
           sum(sign(yhat) * actual_1h_ahead) OVER series AS balance
    FROM prediction_outcomes
    WHERE error IS NOT NULL
    WINDOW series AS (PARTITION BY crypto, model_name, yhat_type ORDER BY ts_utc)
), fallen AS (
    SELECT *, greatest(0, max(balance) OVER series) - balance AS fall
    FROM traded
    WINDOW series AS (PARTITION BY crypto, model_name, yhat_type ORDER BY ts_utc)
)
SELECT crypto, model_name, yhat_type, count(*) AS periods, sum(gain) AS total_gain,
       sum(actual_1h_ahead) AS long_gain, sum(change)::BIGINT AS turnover, max(fall) AS max_drawdown
FROM fallen
GROUP BY crypto, model_name, yhat_type
