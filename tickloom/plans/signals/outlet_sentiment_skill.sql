-- uses: news_price_reaction
SELECT source, count(*) AS items, avg(sentiment) AS mean_sentiment,
       count(reaction_1h) FILTER (abs(sentiment) > 0.1) AS calls,
       avg((sign(reaction_1h) = sign(sentiment))::DOUBLE) FILTER (abs(sentiment) > 0.1) AS hit_rate,
       avg(reaction_1h * sign(sentiment)) FILTER (abs(sentiment) > 0.1) AS mean_signed_reaction
FROM news_price_reaction JOIN (SELECT seq, source FROM news_history) USING (seq)
WHERE sentiment IS NOT NULL
GROUP BY source
