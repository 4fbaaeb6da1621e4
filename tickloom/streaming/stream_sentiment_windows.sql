-- uses: tidy_news
SELECT crypto, to_timestamp((floor(epoch(ts_utc) / 3600) - age) * 3600) AS window_start,
       count(*) AS news_count,
       count(*) FILTER (sentiment > 0.1) AS positive,
       count(*) FILTER (sentiment < -0.1) AS negative,
       greatest(0, least(100, (avg(sentiment) + 1) * 50)) AS sentiment_index
FROM tidy_news, range(24) AS ages(age)
WHERE crypto <> '' AND ts_utc IS NOT NULL AND sentiment IS NOT NULL
GROUP BY crypto, window_start
