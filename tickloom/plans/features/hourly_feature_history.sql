-- uses: hourly_series
SELECT ts_utc, crypto, price_usd, return_1h,
       price_usd / nullif(lag(price_usd, 24) OVER series, 0) - 1 AS return_24h,
       if(count(*) OVER last_3 = 3, avg(price_usd) OVER last_3, NULL) AS ma_3,
       if(count(*) OVER last_6 = 6, avg(price_usd) OVER last_6, NULL) AS ma_6,
       if(count(*) OVER last_24 = 24, avg(price_usd) OVER last_24, NULL) AS ma_24,
       if(count(return_1h) OVER last_6 = 6, stddev_samp(return_1h) OVER last_6, NULL) AS vol_6,
       if(count(return_1h) OVER last_24 = 24, stddev_samp(return_1h) OVER last_24, NULL) AS vol_24
FROM (
    SELECT *, price_usd / nullif(lag(price_usd) OVER (PARTITION BY crypto ORDER BY ts_utc), 0) - 1 AS return_1h
    FROM hourly_series
)
WINDOW series AS (PARTITION BY crypto ORDER BY ts_utc),
       last_3 AS (PARTITION BY crypto ORDER BY ts_utc ROWS 2 PRECEDING),
       last_6 AS (PARTITION BY crypto ORDER BY ts_utc ROWS 5 PRECEDING),
       last_24 AS (PARTITION BY crypto ORDER BY ts_utc ROWS 23 PRECEDING)
