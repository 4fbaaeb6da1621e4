-- uses: finite_ticks
SELECT strftime(tick.ts_utc AT TIME ZONE 'UTC', '%Y-%m-%dT%H:00:00Z') AS ts_utc,
       crypto, price_usd, mktcap_usd, volume_24h_usd, pct_change_1h, pct_change_24h,
       nullif(source, '') AS source,
       strftime(fetched_at_utc AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS fetched_at_utc
FROM finite_ticks AS tick
WHERE crypto <> '' AND tick.ts_utc IS NOT NULL AND price_usd IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY crypto, floor(epoch(tick.ts_utc) / 3600) ORDER BY tick.ts_utc DESC, seq DESC) = 1
