WITH lists AS (
    SELECT payload_id, coin_id, name, json_extract(try_cast(body AS JSON) -> name, '$[*]') AS pairs
    FROM chart_payloads, unnest(['prices', 'market_caps', 'total_volumes']) AS names(name)
), pairs AS (
    SELECT payload_id, coin_id, name, place,
           try_cast((pair -> '$[0]')::VARCHAR AS DOUBLE) AS millis,
           try_cast((pair -> '$[1]')::VARCHAR AS DOUBLE) AS value
    FROM (SELECT * EXCLUDE (pairs), unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM lists)
), extras AS (
    SELECT payload_id, millis,
           last(value ORDER BY place) FILTER (name = 'market_caps') AS mktcap_usd,
           last(value ORDER BY place) FILTER (name = 'total_volumes') AS volume_24h_usd
    FROM pairs GROUP BY payload_id, millis
)
SELECT payload_id, place::INTEGER AS point_no, coin_id,
       make_timestamp((millis * 1000)::BIGINT) AT TIME ZONE 'UTC' AS point_ts,
       value AS price_usd, mktcap_usd, volume_24h_usd
FROM pairs JOIN extras USING (payload_id, millis)
WHERE name = 'prices'
