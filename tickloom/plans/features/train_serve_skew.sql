-- uses: hourly_series, hourly_feature_history, training_set_build
SELECT serve.crypto,
       count(*) AS compared,
       count(*) FILTER (
           abs(train.return_1h - serve.return_1h) > 1e-12 + 1e-6 * abs(serve.return_1h)
           OR abs(train.ma_3 - serve.ma_3) > 1e-12 + 1e-6 * abs(serve.ma_3)
           OR abs(train.ma_6 - serve.ma_6) > 1e-12 + 1e-6 * abs(serve.ma_6)
           OR abs(train.vol_6 - serve.vol_6) > 1e-12 + 1e-6 * abs(serve.vol_6)
       ) AS differing,
       avg(train.vol_6) AS train_vol,
       avg(serve.vol_6) AS serve_vol,
       avg(abs(train.return_1h)) AS train_abs_return,
       avg(abs(serve.return_1h)) AS serve_abs_return
FROM hourly_feature_history AS serve
JOIN hourly_series AS closing USING (crypto, ts_utc)
JOIN training_set_build AS train ON train.crypto = serve.crypto AND train.ts_utc = closing.tick_ts
WHERE serve.return_1h + serve.ma_3 + serve.ma_6 + serve.vol_6 IS NOT NULL
GROUP BY serve.crypto
