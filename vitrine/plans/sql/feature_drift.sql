-- uses: pairs, feature_values
WITH sides AS (
    SELECT 'train' AS side, feature, value FROM feature_values WHERE split = 'train'
    UNION ALL
    SELECT 'serve', feature, coalesce(features[feature], 0)
    FROM pairs, (SELECT DISTINCT feature FROM feature_values)
), bins AS (
    SELECT feature,
           CASE WHEN value IS NULL THEN NULL
                WHEN feature = 'age' THEN least(greatest(floor(value / 10), 1), 8)
                ELSE least(greatest(value, 0), 5) END AS bin,
           count(*) FILTER (side = 'train') AS trained, count(*) FILTER (side = 'serve') AS served,
           greatest(trained / sum(trained) OVER (PARTITION BY feature), 0.0001) AS t,
           greatest(served / sum(served) OVER (PARTITION BY feature), 0.0001) AS s
    FROM sides GROUP BY 1, 2
)
SELECT feature, avg(value) FILTER (side = 'train') AS train_mean,
       avg(value) FILTER (side = 'serve') AS serve_mean,
       (SELECT sum((s - t) * ln(s / t)) FROM bins WHERE bins.feature = sides.feature) AS psi
FROM sides GROUP BY feature
