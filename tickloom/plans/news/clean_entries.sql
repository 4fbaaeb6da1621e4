SELECT entry_id, run_ts, source,
       trim(regexp_replace(coalesce(title, ''), '[\s\v\x85\pZ]+', ' ', 'g')) AS title,
       trim(regexp_replace(coalesce(link, ''), '[\s\v\x85\pZ]+', ' ', 'g')) AS link,
       trim(regexp_replace(coalesce(summary, ''), '[\s\v\x85\pZ]+', ' ', 'g')) AS summary,
       (row_number() OVER (PARTITION BY run_ts, source ORDER BY entry_id))::INTEGER AS item_no
FROM feed_entries
