-- uses: training_set_build
SELECT feature,
       count(value) AS examples,
       avg(value) AS mean_value,
       stddev_pop(value) AS std_value,
       if(std_value = 0, 1, std_value) AS scale_value,
       min(value) AS min_value,
       max(value) AS max_value
FROM unnest(['price_usd', 'return_1h', 'ma_3', 'ma_6', 'vol_6']) AS inputs(feature)
LEFT JOIN (
    FROM training_set_build UNPIVOT (value FOR feature IN (price_usd, return_1h, ma_3, ma_6, vol_6))
) USING (feature)
GROUP BY feature
