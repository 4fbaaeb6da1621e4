-- uses: recent_outcomes
FROM recent_outcomes WHERE error IS NOT NULL
