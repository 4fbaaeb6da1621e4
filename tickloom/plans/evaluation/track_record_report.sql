-- uses: recent_outcomes
SELECT crypto, count(*) AS points_in_window, count(error) AS evaluated,
       avg(direction_hit::DOUBLE) AS hit_rate, avg(abs(error)) AS mae
FROM recent_outcomes
GROUP BY crypto
