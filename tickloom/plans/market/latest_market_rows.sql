-- uses: finite_ticks
SELECT * EXCLUDE (seq)
FROM finite_ticks
WHERE crypto IS NOT NULL AND ts_utc IS NOT NULL AND price_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crypto ORDER BY ts_utc DESC, seq DESC) = 1
