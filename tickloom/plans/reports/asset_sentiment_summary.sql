-- uses: mood_by_period
FROM mood_by_period WHERE utc_date IS NOT NULL
