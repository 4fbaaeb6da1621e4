-- Market rows with NaN and infinities turned into null.
SELECT seq, ts_utc, crypto,
       if(isfinite(price_usd), price_usd, NULL) AS price_usd,
       if(isfinite(mktcap_usd), mktcap_usd, NULL) AS mktcap_usd,
       if(isfinite(volume_24h_usd), volume_24h_usd, NULL) AS volume_24h_usd,
       if(isfinite(pct_change_1h), pct_change_1h, NULL) AS pct_change_1h,
       if(isfinite(pct_change_24h), pct_change_24h, NULL) AS pct_change_24h,
       source, fetched_at_utc
FROM market_ticks
