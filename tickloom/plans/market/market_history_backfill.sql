-- uses: chart_point_rows
WITH hours AS (
    SELECT *, date_trunc('hour', point_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS ts_utc
    FROM chart_point_rows
    QUALIFY row_number() OVER (PARTITION BY payload_id, ts_utc ORDER BY point_no DESC) = 1
), filled AS (
    SELECT *, last_value(price_usd IGNORE NULLS) OVER (PARTITION BY payload_id ORDER BY ts_utc) AS known FROM hours
), changed AS (
    SELECT *,
           (known / nullif(lag(known, 1) OVER chart, 0) - 1) * 100 AS pct_change_1h,
           (known / nullif(lag(known, 24) OVER chart, 0) - 1) * 100 AS pct_change_24h
    FROM filled
    WINDOW chart AS (PARTITION BY payload_id ORDER BY ts_utc)
)
SELECT ts_utc, crypto, price_usd, mktcap_usd, volume_24h_usd, pct_change_1h, pct_change_24h, source, fetched_at_utc
FROM changed JOIN chart_payloads USING (payload_id, coin_id) JOIN assets USING (coin_id)
WHERE price_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crypto, ts_utc ORDER BY payload_id DESC) = 1
