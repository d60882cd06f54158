-- uses: folds, feature_values
SELECT held_out::INT AS fold, feature, count(value) AS n_values, avg(value) AS mean,
       if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM folds JOIN feature_values USING (idx) JOIN range(3) r(held_out) ON held_out != folds.fold
GROUP BY 1, 2
