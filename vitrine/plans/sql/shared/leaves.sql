-- The leaf that each row of subjects (id, features) reaches in each tree of the nodes in model.
WITH RECURSIVE given AS MATERIALIZED (
    SELECT id, unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS value
    FROM subjects
), walk AS (
    SELECT id, model_name, tree, node FROM subjects, model WHERE node = 0
    UNION ALL
    SELECT id, model_name, tree,
           CASE WHEN value IS NULL THEN missing_node
                WHEN (value - mean) / scale < threshold THEN yes_node
                WHEN (value - mean) / scale = threshold AND op = '<=' THEN yes_node
                ELSE no_node END
    FROM walk JOIN model USING (model_name, tree, node) LEFT JOIN given USING (id, feature)
    WHERE leaf IS NULL
)
SELECT id, model_name, base_margin, tree, leaf
FROM walk JOIN model USING (model_name, tree, node) WHERE leaf IS NOT NULL
