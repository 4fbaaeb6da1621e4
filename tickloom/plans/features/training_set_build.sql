WITH prices AS (
    SELECT crypto, ts_utc, arg_max(price_usd, seq) AS price_usd
    FROM market_ticks AS tick
    WHERE crypto IS NOT NULL AND ts_utc IS NOT NULL AND isfinite(tick.price_usd)
    GROUP BY crypto, ts_utc
), moves AS (
    SELECT *, price_usd / nullif(lag(price_usd) OVER (PARTITION BY crypto ORDER BY ts_utc), 0) - 1 AS return_1h
    FROM prices
)
SELECT crypto, ts_utc, price_usd, return_1h,
       avg(price_usd) OVER (PARTITION BY crypto ORDER BY ts_utc ROWS 2 PRECEDING) AS ma_3,
       avg(price_usd) OVER last_6 AS ma_6,
       stddev_samp(return_1h) OVER last_6 AS vol_6,
       lead(return_1h) OVER series AS return_1h_ahead,
       lead(ts_utc) OVER series AS target_ts
FROM moves
WINDOW series AS (PARTITION BY crypto ORDER BY ts_utc), last_6 AS (PARTITION BY crypto ORDER BY ts_utc ROWS 5 PRECEDING)
QUALIFY count(return_1h) OVER last_6 = 6 AND return_1h_ahead IS NOT NULL
