SELECT * REPLACE (
    upper(regexp_replace(crypto, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS crypto,
    if(isfinite(sentiment), sentiment, NULL) AS sentiment
)
FROM news_history
