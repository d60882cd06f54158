-- uses: feature_values
SELECT split, feature, count(value) AS n_values, count(*) - count(value) AS n_nulls,
       min(value) AS min_value, max(value) AS max_value,
       quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.9) AS p90,
       quantile_disc(value, 0.99) AS p99
FROM feature_values GROUP BY 1, 2
