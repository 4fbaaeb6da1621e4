-- uses: hourly_feature_history
FROM hourly_feature_history
