SELECT 'market_ticks' AS table_name, count(*) AS row_count, count(*) - count(ts_utc) AS undated_rows,
       min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM market_ticks
UNION ALL
SELECT 'prediction_log', count(*), count(*) - count(ts_utc), min(ts_utc), max(ts_utc) FROM prediction_log
UNION ALL
SELECT 'news_history', count(*), count(*) - count(ts_utc), min(ts_utc), max(ts_utc) FROM news_history
