-- uses: hourly_series
SELECT crypto,
       count(*) AS compared,
       count(*) FILTER (is_stretched) AS stretched,
       avg(abs(reported - computed)) AS mean_abs_diff,
       max(abs(reported - computed)) AS max_abs_diff,
       avg(abs(reported - computed)) FILTER (NOT is_stretched) AS mean_abs_diff_unstretched
FROM (
    SELECT crypto, pct_change_24h AS reported,
           100 * (price_usd / nullif(lag(price_usd, 24) OVER series, 0) - 1) AS computed,
           lag(ts_utc, 24) OVER series < ts_utc - INTERVAL 24 HOURS AS is_stretched
    FROM hourly_series
    WINDOW series AS (PARTITION BY crypto ORDER BY ts_utc)
)
WHERE isfinite(reported) AND isfinite(computed)
GROUP BY crypto
