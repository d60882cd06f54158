-- uses: outcomes, customers
SELECT experiment_id, coalesce(gender, 'other') AS stratum, arm, spend
FROM outcomes LEFT JOIN customers ON idx = uuid
