-- uses: merged_history
SELECT * EXCLUDE (seq, fetch_id) FROM merged_history
