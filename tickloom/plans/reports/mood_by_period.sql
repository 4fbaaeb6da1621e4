-- uses: asset_rows, tidy_news
-- Each asset's sentiment on every date with news and, under a null date, in the newest batch.
WITH items AS (
    SELECT (ts_utc AT TIME ZONE 'UTC')::DATE AS utc_date, crypto AS tag, sentiment
    FROM tidy_news WHERE ts_utc IS NOT NULL
    UNION ALL
    SELECT NULL, crypto, sentiment FROM tidy_news WHERE ts_utc = (SELECT max(ts_utc) FROM tidy_news)
    UNION ALL
    SELECT NULL, NULL, NULL
), relevant AS (
    SELECT crypto, utc_date, if(tag IN (crypto, 'ALL'), sentiment, NULL) AS sentiment
    FROM (SELECT DISTINCT crypto FROM asset_rows), items
)
SELECT crypto, utc_date,
       count(sentiment) AS news_count,
       avg(sentiment) AS sentiment_score,
       if(news_count > 0, greatest(0, least(100, (sentiment_score + 1) * 50)), NULL) AS sentiment_index,
       CASE WHEN round(sentiment_score, 9) >= 0.2 THEN 'Positive'
            WHEN round(sentiment_score, 9) <= -0.2 THEN 'Negative'
            WHEN round(sentiment_score, 9) >= 0.05 THEN 'Slightly positive'
            WHEN round(sentiment_score, 9) <= -0.05 THEN 'Slightly negative'
            WHEN news_count > 0 THEN 'Neutral' END AS bucket,
       100 * avg((sentiment > 0.1)::DOUBLE) AS pos_pct,
       100 * avg((abs(sentiment) <= 0.1)::DOUBLE) AS neu_pct,
       100 * avg((sentiment < -0.1)::DOUBLE) AS neg_pct
FROM relevant
GROUP BY crypto, utc_date
