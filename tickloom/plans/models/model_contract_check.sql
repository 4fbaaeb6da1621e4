WITH lists AS (
    SELECT *,
           ['ts_utc', 'crypto', 'price_usd', 'return_1h', 'return_24h',
            'ma_3', 'ma_6', 'ma_24', 'vol_6', 'vol_24'] AS live,
           CASE WHEN len(features) > 0 THEN features WHEN len(feature_cols) > 0 THEN feature_cols END AS expected
    FROM model_bundles
)
SELECT bundle_id, column_name,
       CASE WHEN NOT list_contains(live, column_name) THEN 'missing'
            WHEN list_contains(expected, column_name) THEN 'ok' ELSE 'extra' END AS status,
       model_name, target
FROM lists, unnest(list_distinct(list_concat(live, expected))) AS names(column_name)
WHERE expected IS NOT NULL
UNION ALL
SELECT bundle_id, '', 'cannot_compare', model_name, target FROM lists WHERE expected IS NULL
