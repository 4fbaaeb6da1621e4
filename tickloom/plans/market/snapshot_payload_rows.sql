WITH answered AS (
    SELECT * REPLACE (try_cast(body AS JSON) AS body) FROM price_snapshots WHERE http_status = 200
), asked AS (
    SELECT fetch_id, source, fetched_at_utc, unnest(list_distinct(cryptos)) AS crypto
    FROM answered WHERE json_type(body) = 'OBJECT'
), quotes AS (
    SELECT fetch_id, coin.key AS coin_id, coin.value AS quote FROM answered, json_each(body) AS coin
)
SELECT fetch_id, crypto,
       date_trunc('hour', fetched_at_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS ts_utc,
       try_cast((quote -> 'usd')::VARCHAR AS DOUBLE) AS price_usd,
       try_cast((quote -> 'usd_market_cap')::VARCHAR AS DOUBLE) AS mktcap_usd,
       try_cast((quote -> 'usd_24h_vol')::VARCHAR AS DOUBLE) AS volume_24h_usd,
       try_cast((quote -> 'usd_24h_change')::VARCHAR AS DOUBLE) AS pct_change_24h,
       source, fetched_at_utc
FROM asked LEFT JOIN assets USING (crypto) LEFT JOIN quotes USING (fetch_id, coin_id)
