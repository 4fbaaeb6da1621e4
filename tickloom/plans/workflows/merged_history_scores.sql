-- uses: merged_history, bundle_terms
-- Features and the current model's prediction for every hour of the history after the responses were merged in.
WITH closes AS (
    SELECT crypto, date_trunc('hour', ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS ts_utc,
           arg_max(price_usd, merged_history.ts_utc) AS price_usd
    FROM merged_history
    WHERE crypto IS NOT NULL AND merged_history.ts_utc IS NOT NULL AND merged_history.price_usd IS NOT NULL
    GROUP BY 1, 2
), tails AS (
    SELECT *, list_reverse(list(price_usd) OVER (PARTITION BY crypto ORDER BY ts_utc ROWS 24 PRECEDING)) AS prices
    FROM closes
), features AS (
    SELECT crypto, ts_utc, price_usd,
           moves[1] AS return_1h,
           price_usd / nullif(prices[25], 0) - 1 AS return_24h,
           if(len(prices) >= 3, list_avg(prices[1:3]), NULL) AS ma_3,
           if(len(prices) >= 6, list_avg(prices[1:6]), NULL) AS ma_6,
           if(len(prices) >= 24, list_avg(prices[1:24]), NULL) AS ma_24,
           if(list_count(moves[1:6]) = 6, list_stddev_samp(moves[1:6]), NULL) AS vol_6,
           if(list_count(moves) = 24, list_stddev_samp(moves), NULL) AS vol_24
    FROM (SELECT *, [prices[i] / nullif(prices[i + 1], 0) - 1 FOR i IN range(1, 25)] AS moves FROM tails)
)
SELECT crypto, ts_utc, price_usd, return_1h, ma_3, ma_6, vol_6,
       any_value(intercept) + sum(weight * (if(isfinite(value), value, 0) - mean) / scale) AS yhat,
       yhat_type, model_name
FROM (
    SELECT *, [price_usd, return_1h, return_24h, ma_3, ma_6, ma_24, vol_6, vol_24][feature_no] AS value
    FROM features, bundle_terms WHERE in_use AND applicable
)
GROUP BY ALL
