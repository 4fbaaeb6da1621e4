-- uses: distinct_stories
SELECT seq, ts_utc, crypto, title, source, link, sentiment
FROM distinct_stories
ORDER BY ts_utc DESC NULLS LAST, seq
LIMIT 120
