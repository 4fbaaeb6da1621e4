-- uses: hourly_feature_history, tidy_news
WITH items AS (
    SELECT crypto AS tag, sentiment, age, floor(epoch(ts_utc) / 3600) + age AS hour
    FROM tidy_news, range(24) AS ages(age)
), figures AS (
    SELECT crypto, ts_utc,
           count(sentiment) FILTER (age = 0) AS count_1h, avg(sentiment) FILTER (age = 0) AS sentiment_1h,
           count(sentiment) AS count_24h, avg(sentiment) AS sentiment_24h
    FROM hourly_feature_history JOIN items ON hour = epoch(ts_utc) / 3600
    WHERE tag IN (crypto, 'ALL')
    GROUP BY crypto, ts_utc
)
SELECT hourly_feature_history.*,
       coalesce(count_1h, 0) AS news_count_1h, sentiment_1h, coalesce(count_24h, 0) AS news_count_24h, sentiment_24h
FROM hourly_feature_history LEFT JOIN figures USING (crypto, ts_utc)
