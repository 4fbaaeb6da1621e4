-- uses: merged_history_scores, snapshot_payload_rows
SELECT scores.*
FROM (FROM snapshot_payload_rows QUALIFY row_number() OVER (PARTITION BY crypto ORDER BY fetch_id DESC) = 1) AS latest
ASOF JOIN merged_history_scores AS scores ON latest.crypto = scores.crypto AND latest.ts_utc >= scores.ts_utc
WHERE latest.price_usd IS NOT NULL
