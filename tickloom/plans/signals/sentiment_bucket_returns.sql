-- uses: unified_feature_set
SELECT CASE WHEN score IS NULL THEN 'No news'
            WHEN score >= 0.2 THEN 'Positive' WHEN score <= -0.2 THEN 'Negative'
            WHEN score >= 0.05 THEN 'Slightly positive' WHEN score <= -0.05 THEN 'Slightly negative'
            ELSE 'Neutral' END AS bucket,
       count(*) AS asset_hours,
       avg(next_return) AS mean_next_return,
       stddev_samp(next_return) AS std_next_return,
       avg((next_return > 0)::DOUBLE) AS up_share
FROM (
    SELECT round(sentiment_1h, 9) AS score, lead(return_1h) OVER (PARTITION BY crypto ORDER BY ts_utc) AS next_return
    FROM unified_feature_set
)
WHERE next_return IS NOT NULL
GROUP BY bucket
