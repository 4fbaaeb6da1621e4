-- uses: distinct_stories
SELECT seq, ts_utc, crypto, title, source, link, sentiment FROM distinct_stories WHERE found AND sentiment <> 0
