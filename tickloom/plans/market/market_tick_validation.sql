SELECT source, fetch_date, verdict, count(*) AS row_count, count(DISTINCT crypto) AS asset_count
FROM (
    SELECT source, crypto, (fetched_at_utc AT TIME ZONE 'UTC')::DATE AS fetch_date,
           CASE
               WHEN row_number() OVER (PARTITION BY seq) > 1 THEN 'repeated'
               WHEN ts_utc IS NULL THEN 'no_time'
               WHEN crypto IS NULL THEN 'no_asset'
               WHEN price_usd IS NULL OR NOT isfinite(price_usd) THEN 'no_price'
               WHEN seq < max(seq) FILTER (isfinite(price_usd)) OVER (PARTITION BY crypto, ts_utc) THEN 'superseded'
               ELSE 'usable'
           END AS verdict
    FROM market_ticks
)
GROUP BY source, fetch_date, verdict
