-- uses: entry_fates
SELECT entry_id, run_ts, source, item_no, link FROM entry_fates WHERE fate = 'kept'
