-- uses: clean_entries
-- What an ingest run does with each entry.
SELECT *,
       CASE WHEN item_no > 50 THEN 'over_limit'
            WHEN link = '' THEN 'kept'
            WHEN link IN (SELECT link FROM news_history) THEN 'stored'
            WHEN entry_id > min(entry_id) FILTER (item_no <= 50) OVER (PARTITION BY link) THEN 'repeated'
            ELSE 'kept' END AS fate
FROM clean_entries
