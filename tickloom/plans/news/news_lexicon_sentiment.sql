-- uses: entry_words
SELECT entry_id, hits, round(total / sqrt(total * total + 15), 4) + 0 AS sentiment
FROM (
    SELECT entry_id, count(*) FILTER (valence <> 0) AS hits, coalesce(sum(valence), 0) AS total
    FROM feed_entries LEFT JOIN entry_words USING (entry_id)
    GROUP BY entry_id
)
