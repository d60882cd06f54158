-- uses: folds, customer_maps AS subjects, stored_nodes AS model, margins
WITH means AS (
    SELECT model_name, avg(accuracy) AS mean_accuracy,
           min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy
    FROM (SELECT model_name, avg((label = prediction)::INT) AS accuracy
          FROM folds JOIN margins ON id = idx GROUP BY model_name, fold)
    GROUP BY model_name
)
SELECT *, model_name = (SELECT min(model_name) FROM means
                        WHERE mean_accuracy >= (SELECT max(mean_accuracy) FROM means) - 1e-12)
          AS is_best
FROM means
