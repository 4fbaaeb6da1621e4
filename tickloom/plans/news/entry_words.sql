-- Every word of every entry, with what the lexicon says about it.
SELECT entry_id, place, valence, modifier
FROM (
    SELECT entry_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT entry_id, regexp_extract_all(lower(concat(title, '. ', summary)), '[a-z]+') AS words FROM feed_entries)
)
LEFT JOIN sentiment_lexicon USING (word)
