-- The logged predictions that name an asset and a time, under tidied symbols.
SELECT *
FROM (
    SELECT * REPLACE (
        upper(regexp_replace(crypto, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS crypto,
        if(isfinite(yhat), yhat, NULL) AS yhat
    )
    FROM prediction_log
)
WHERE crypto NOT IN ('', 'ALL') AND ts_utc IS NOT NULL
