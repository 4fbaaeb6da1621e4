-- uses: hourly_prices, market_history_backfill
SELECT crypto, ts_utc,
       coalesce(polled.price_usd, chart.price_usd) AS price_usd,
       CASE WHEN chart.price_usd IS NULL THEN 'stored'
            WHEN polled.price_usd IS NULL THEN 'backfill' ELSE 'both' END AS origin,
       chart.price_usd / nullif(polled.price_usd, 0) - 1 AS chart_deviation
FROM hourly_prices AS polled FULL JOIN market_history_backfill AS chart USING (crypto, ts_utc)
