-- uses: finite_ticks
SELECT * EXCLUDE (seq), seq
FROM finite_ticks QUALIFY row_number() OVER (PARTITION BY ts_utc, crypto ORDER BY seq DESC) = 1
