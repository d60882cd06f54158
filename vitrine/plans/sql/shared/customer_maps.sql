-- uses: feature_values
SELECT idx AS id, map_from_entries(list((feature, value))) AS features
FROM feature_values GROUP BY idx
