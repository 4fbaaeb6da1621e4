-- uses: finite_ticks, snapshot_payload_rows
-- The history after the responses were merged in; fetch_id is null for rows stored before.
FROM (FROM finite_ticks UNION ALL BY NAME FROM snapshot_payload_rows)
QUALIFY row_number() OVER (PARTITION BY ts_utc, crypto ORDER BY fetch_id DESC NULLS LAST, seq DESC) = 1
