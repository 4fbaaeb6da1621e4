-- The market rows that name an asset, under tidied symbols.
SELECT *
FROM (
    SELECT * REPLACE (upper(regexp_replace(crypto, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS crypto)
    FROM market_ticks
)
WHERE crypto NOT IN ('', 'ALL')
