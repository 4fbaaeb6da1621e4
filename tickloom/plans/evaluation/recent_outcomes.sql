-- uses: prediction_outcomes
FROM prediction_outcomes QUALIFY ts_utc >= max(ts_utc) OVER (PARTITION BY crypto) - INTERVAL 72 HOURS
