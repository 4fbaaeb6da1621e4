WITH statuses AS (
    SELECT folder, try_cast(max(body) FILTER (file_name = 'status.json') AS JSON) AS status
    FROM live_files
    GROUP BY folder
), keyed AS (
    SELECT *, json_keys(status) AS present,
           [k FOR k IN ['ok', 'success', 'is_ok', 'status_ok'] IF k IN present][1] AS success_key,
           [k FOR k IN ['last_run_utc', 'updated_at_utc', 'ts_utc', 'timestamp_utc'] IF k IN present][1] AS run_key
    FROM statuses
)
SELECT folder,
       CASE (status -> success_key)::VARCHAR
           WHEN 'true' THEN 'OK' WHEN 'false' THEN 'FAILED' ELSE 'UPDATED' END AS badge,
       if(json_type(status, run_key) = 'VARCHAR', nullif(status ->> run_key, ''), NULL) AS last_run,
       if(json_type(status, 'stage') = 'VARCHAR', status ->> 'stage', NULL) AS stage,
       if(json_type(status, 'message') = 'VARCHAR', status ->> 'message', NULL) AS message
FROM keyed
