-- uses: mood_by_period
SELECT * EXCLUDE (utc_date) FROM mood_by_period WHERE utc_date IS NULL
