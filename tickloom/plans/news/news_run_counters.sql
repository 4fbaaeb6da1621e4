-- uses: entry_fates
SELECT run_ts, source,
       count(*) AS offered,
       count(*) FILTER (fate <> 'over_limit') AS seen,
       count(*) FILTER (fate = 'stored') AS skipped_stored,
       count(*) FILTER (fate = 'repeated') AS skipped_repeated,
       count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'kept' AND link = '') AS kept_without_link
FROM entry_fates
GROUP BY run_ts, source
