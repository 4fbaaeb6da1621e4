-- uses: asset_rows
WITH closes AS (
    SELECT crypto, date_trunc('hour', ts_utc) AS hour, price_usd, mktcap_usd
    FROM asset_rows
    WHERE ts_utc IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
    QUALIFY row_number() OVER (PARTITION BY crypto, date_trunc('hour', ts_utc) ORDER BY ts_utc DESC, seq DESC) = 1
),
returns AS (
    SELECT now.crypto, now.hour, now.price_usd / earlier.price_usd - 1 AS own,
           if(isfinite(earlier.mktcap_usd) AND earlier.mktcap_usd > 0, earlier.mktcap_usd, NULL) AS weight
    FROM closes now JOIN closes earlier ON now.crypto = earlier.crypto AND now.hour = earlier.hour + INTERVAL 1 HOUR
),
whole AS (SELECT hour, sum(weight * own) / sum(weight) AS market FROM returns WHERE weight IS NOT NULL GROUP BY hour)
SELECT crypto, count(*) AS hours,
       CASE WHEN min(market) = max(market) THEN NULL WHEN min(own) = max(own) THEN 0
            ELSE covar_pop(own, market) / var_pop(market) END AS beta,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM returns JOIN whole USING (hour)
GROUP BY crypto
