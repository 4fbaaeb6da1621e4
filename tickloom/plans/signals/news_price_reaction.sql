-- uses: asset_prices, tidy_news
SELECT item.seq, item.crypto, item.ts_utc, item.sentiment,
       earlier.price_usd AS price_before, after_1h.price_usd AS price_after_1h, after_24h.price_usd AS price_after_24h,
       price_after_1h / nullif(price_before, 0) - 1 AS reaction_1h,
       price_after_24h / nullif(price_before, 0) - 1 AS reaction_24h
FROM tidy_news AS item
ASOF LEFT JOIN asset_prices AS earlier ON item.crypto = earlier.crypto AND item.ts_utc >= earlier.ts_utc
ASOF LEFT JOIN asset_prices AS after_1h
    ON item.crypto = after_1h.crypto AND item.ts_utc + INTERVAL 1 HOUR <= after_1h.ts_utc
ASOF LEFT JOIN asset_prices AS after_24h
    ON item.crypto = after_24h.crypto AND item.ts_utc + INTERVAL 24 HOURS <= after_24h.ts_utc
WHERE item.crypto NOT IN ('', 'ALL') AND item.ts_utc IS NOT NULL
