-- uses: clean_entries
SELECT entry_id, title, link, summary, trim(title || '. ' || summary) AS scoring_text, md5(link || '||' || title) AS id
FROM clean_entries
