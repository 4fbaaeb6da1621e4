-- uses: bundle_terms, feature_vectors
SELECT utc_date, input_no, feature,
       count(*) AS feature_rows,
       count(*) - count(z) AS missing,
       avg(z) AS mean_z,
       stddev_pop(z) AS std_z,
       avg((abs(z) > 3)::DOUBLE) AS beyond_3_share
FROM (
    SELECT (ts_utc AT TIME ZONE 'UTC')::DATE AS utc_date, input_no, feature, (vector[feature_no] - mean) / scale AS z
    FROM feature_vectors, bundle_terms
    WHERE in_use
)
GROUP BY utc_date, input_no, feature
