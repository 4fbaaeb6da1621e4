-- uses: asset_rows
SELECT crypto,
       count(*) AS history_rows,
       min(ts_utc) AS first_ts,
       max(ts_utc) AS last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 3.6e9 AS hours_covered,
       coalesce(least(72, round_even(hours_covered, 0)), 72)::INTEGER AS effective_hours
FROM (SELECT DISTINCT crypto, ts_utc FROM asset_rows)
GROUP BY crypto
UNION ALL
SELECT DISTINCT upper(trim(crypto)), 0, NULL, NULL, NULL, 72
FROM assets
WHERE upper(trim(crypto)) NOT IN ('', 'ALL') AND NOT EXISTS (FROM asset_rows)
