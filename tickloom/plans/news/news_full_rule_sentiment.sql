WITH RECURSIVE texts AS (
    SELECT entry_id, concat(title, '. ', summary) AS text, regexp_extract_all(text, '[A-Za-z]+') AS words
    FROM feed_entries
),
words AS (
    SELECT entry_id, place, written, sentiment_lexicon.valence, kind = 'contrast' AS is_contrast,
           list(written) OVER (in_text ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS onwards,
           CASE lag(modifier) OVER in_text WHEN 'boost' THEN 0.293 WHEN 'damp' THEN -0.293 ELSE 0 END AS push,
           bool_or(modifier = 'negate') OVER (in_text ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS is_negated
    FROM (SELECT entry_id, unnest(words) AS written, generate_subscripts(words, 1) AS place FROM texts)
    LEFT JOIN sentiment_lexicon ON word = lower(written)
    LEFT JOIN sentiment_phrases ON phrase = lower(written)
    WINDOW in_text AS (PARTITION BY entry_id ORDER BY place)
),
idioms AS (
    SELECT entry_id, place, place + size AS stop, array_to_string(onwards[:size], ' ') AS written, phrases.valence
    FROM (SELECT *, unnest([2, 3, 4]) AS size FROM words)
    JOIN sentiment_phrases phrases ON kind = 'idiom' AND phrase = lower(array_to_string(onwards[:size], ' '))
    WHERE size <= len(onwards)
),
matched AS (
    SELECT * FROM idioms QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY place, stop DESC) = 1
    UNION ALL
    SELECT idioms.* FROM matched JOIN idioms ON idioms.entry_id = matched.entry_id AND idioms.place >= matched.stop
    QUALIFY row_number() OVER (PARTITION BY idioms.entry_id ORDER BY idioms.place, idioms.stop DESC) = 1
),
worded AS (
    SELECT entry_id, place, written, valence FROM matched
    UNION ALL
    SELECT entry_id, place, written, valence
    FROM words ANTI JOIN (SELECT entry_id, unnest(range(place, stop)) AS place FROM matched) USING (entry_id, place)
),
gaps AS (
    SELECT entry_id, unnest(parts) AS gap, generate_subscripts(parts, 1) - 0.5 AS place
    FROM (SELECT entry_id, regexp_split_to_array(text, '[A-Za-z]+') AS parts FROM texts)
),
terms AS (
    SELECT entry_id, place, if(is_negated, -0.74, 1) * (worded.valence + sign(worded.valence)
           * (push + if(regexp_matches(text, '[a-z]') AND worded.written = upper(worded.written), 0.733, 0))) AS value
    FROM worded JOIN words USING (entry_id, place) JOIN texts USING (entry_id)
    WHERE worded.valence <> 0
    UNION ALL
    SELECT entry_id, place, valence
    FROM (SELECT entry_id, place, unnest(regexp_extract_all(gap, '[^[:ascii:]]')) AS phrase FROM gaps)
    JOIN sentiment_phrases USING (phrase)
    WHERE kind = 'emoji' AND valence <> 0
),
sums AS (
    SELECT entry_id, count(*) AS hits,
           sum(value * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1 END) AS total
    FROM terms
    LEFT JOIN (SELECT entry_id, min(place) AS turn FROM words WHERE is_contrast GROUP BY ALL) USING (entry_id)
    GROUP BY entry_id
)
SELECT entry_id, hits, round(total / sqrt(total * total + 15), 4) + 0 AS sentiment
FROM (
    SELECT entry_id, coalesce(hits, 0) AS hits, coalesce(total, 0)
           + if(abs(total) > 1e-9, sign(total) * 0.292 * least(len(regexp_extract_all(text, '!')), 4), 0) AS total
    FROM texts LEFT JOIN sums USING (entry_id)
)
