-- uses: unified_feature_set
SELECT crypto, lag_hours::INTEGER AS lag_hours, count(x) AS pairs,
       if(pairs >= 3 AND max(x) - min(x) > 1e-12 AND max(y) - min(y) > 1e-12, corr(x, y), NULL) AS correlation
FROM (
    SELECT news.crypto, lag_hours, news.sentiment_1h + 0 * later.return_1h AS x,
           later.return_1h + 0 * news.sentiment_1h AS y
    FROM (FROM unified_feature_set, range(-6, 7) AS lags(lag_hours)) AS news
    LEFT JOIN unified_feature_set AS later
        ON later.crypto = news.crypto AND epoch(later.ts_utc) = epoch(news.ts_utc) + 3600 * lag_hours
)
GROUP BY crypto, lag_hours
