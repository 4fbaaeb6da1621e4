-- uses: asset_stories
SELECT crypto,
       count(*) FILTER (found) AS items_shown,
       count(sentiment) FILTER (found) AS items_scored,
       avg(sentiment) FILTER (found) AS sentiment_score,
       if(items_scored > 0, greatest(0, least(100, (sentiment_score + 1) * 50)), NULL) AS sentiment_index,
       if(items_scored > 0, 100 * count(*) FILTER (found AND sentiment > 0.1) / items_shown, NULL) AS pos_pct,
       if(items_scored > 0, 100 * count(*) FILTER (found AND abs(sentiment) <= 0.1) / items_shown, NULL) AS neu_pct,
       if(items_scored > 0, 100 * count(*) FILTER (found AND sentiment < -0.1) / items_shown, NULL) AS neg_pct
FROM asset_stories
GROUP BY crypto
