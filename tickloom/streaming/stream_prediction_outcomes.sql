-- uses: prediction_outcomes
SELECT crypto, model_name, count(error) AS evaluated, count(*) - count(error) AS unevaluated,
       count(*) FILTER (direction_hit) AS hits, avg(abs(error)) AS mae
FROM prediction_outcomes
GROUP BY crypto, model_name
