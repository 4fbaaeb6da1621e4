-- uses: entry_words
WITH terms AS (
    SELECT entry_id,
           valence + sign(valence) * CASE lag(modifier) OVER words
                WHEN 'boost' THEN 0.293 WHEN 'damp' THEN -0.293 ELSE 0 END AS value,
           coalesce('negate' IN (lag(modifier, 1) OVER words, lag(modifier, 2) OVER words,
                   lag(modifier, 3) OVER words), false) AS flipped
    FROM entry_words
    WINDOW words AS (PARTITION BY entry_id ORDER BY place)
    QUALIFY valence <> 0
)
SELECT entry_id, round(total / sqrt(total * total + 15), 4) + 0 AS sentiment, negated
FROM (
    SELECT entry_id, coalesce(sum(if(flipped, value * -0.74, value)), 0) AS total, count(*) FILTER (flipped) AS negated
    FROM feed_entries LEFT JOIN terms USING (entry_id)
    GROUP BY entry_id
)
