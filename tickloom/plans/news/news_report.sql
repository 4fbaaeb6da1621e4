-- uses: asset_stories
SELECT crypto, (row_number() OVER (PARTITION BY crypto ORDER BY ts_utc DESC NULLS LAST, seq))::INTEGER AS list_no,
       seq, ts_utc, tag, title, source, sentiment, link
FROM asset_stories
QUALIFY list_no <= 120
