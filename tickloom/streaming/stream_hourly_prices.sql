-- uses: hourly_series
SELECT crypto, ts_utc, price_usd, tick_ts FROM hourly_series
