-- uses: asset_prices, prediction_outcomes
WITH moves AS (
    SELECT *, lag(ts_utc) OVER series AS previous_ts, price_usd / nullif(lag(price_usd) OVER series, 0) - 1 AS change
    FROM asset_prices
    WINDOW series AS (PARTITION BY crypto ORDER BY ts_utc)
), gathered AS (
    SELECT crypto, ts_utc,
           list({'since': previous_ts, 'change': change})
               OVER (PARTITION BY crypto ORDER BY ts_utc ROWS 11 PRECEDING) AS last_12,
           count(*) FILTER (price_usd <> 0) OVER (
               PARTITION BY crypto ORDER BY ts_utc RANGE INTERVAL 72 HOURS PRECEDING EXCLUDE CURRENT ROW
           ) AS window_returns
    FROM moves
), volatilities AS (
    SELECT crypto, ts_utc,
           list_stddev_samp([m.change FOR m IN last_12 IF m.since >= ts_utc - INTERVAL 72 HOURS]) AS volatility
    FROM gathered WHERE window_returns >= 6
)
SELECT model_name,
       CASE WHEN yhat > 0 THEN 'UP' WHEN yhat < 0 THEN 'DOWN' ELSE 'FLAT' END AS direction,
       CASE WHEN coalesce(volatility, 0) = 0 OR abs(yhat) / volatility < 0.25 THEN 'Low'
            WHEN abs(yhat) / volatility < 0.75 THEN 'Medium' ELSE 'High' END AS strength,
       count(*) AS signals,
       avg(direction_hit::DOUBLE) AS hit_rate,
       avg(actual_1h_ahead) AS mean_actual
FROM prediction_outcomes LEFT JOIN volatilities USING (crypto, ts_utc)
WHERE error IS NOT NULL
GROUP BY ALL
