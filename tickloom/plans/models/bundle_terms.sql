-- One row per bundle and input, after the fallbacks for input list and scaler.
WITH known AS (
    SELECT *, ['price_usd', 'return_1h', 'return_24h', 'ma_3', 'ma_6', 'ma_24', 'vol_6', 'vol_24'] AS all_features,
           NOT coalesce(len([f FOR f IN features IF f IN all_features]) = nullif(len(features), 0), false)
               AS used_fallback
    FROM model_bundles
), chosen AS (
    SELECT *, if(used_fallback, all_features, features) AS inputs, len(inputs) AS n FROM known
), checked AS (
    SELECT *,
           len(coefficients) = n AND len([c FOR c IN coefficients IF isfinite(c)]) = n AS applicable,
           coalesce(
               len(scaler.means) = n AND len([m FOR m IN scaler.means IF isfinite(m)]) = n
               AND len(scaler.scales) = n AND len([s FOR s IN scaler.scales IF isfinite(s) AND s <> 0]) = n,
               false
           ) AS scaled
    FROM chosen
)
SELECT bundle_id, saved_at, used_fallback, scaled, applicable, intercept,
       bundle_id = (SELECT max(bundle_id) FROM model_bundles) AS in_use,
       coalesce(target, 'return_1h_ahead') AS yhat_type,
       coalesce(model_name, 'model') AS model_name,
       input_no::INTEGER AS input_no,
       inputs[input_no] AS feature,
       list_position(all_features, inputs[input_no]) AS feature_no,
       if(scaled, scaler.means[input_no], 0) AS mean,
       if(scaled, scaler.scales[input_no], 1) AS scale,
       coefficients[input_no] AS weight
FROM checked, unnest(range(1, n + 1)) AS places(input_no)
