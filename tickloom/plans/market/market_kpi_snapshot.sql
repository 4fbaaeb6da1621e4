-- uses: price_history_window
SELECT crypto,
       max(ts_utc) AS latest_ts,
       max(price_usd) FILTER (age = 1) AS latest_price,
       max(return_1h) FILTER (age = 1) AS last_return,
       if(count(return_1h) >= 6, stddev_samp(return_1h) FILTER (age <= 12), NULL) AS recent_vol,
       count(*) AS window_rows
FROM (SELECT *, row_number() OVER (PARTITION BY crypto ORDER BY ts_utc DESC) AS age FROM price_history_window)
GROUP BY crypto
