-- uses: policy_maps AS subjects, stored_nodes AS model, margins
SELECT t.model_name, count(*) AS pairs,
       count(*) FILTER (NOT list_has_all(map_keys(features), names)) AS incomplete,
       count(*) FILTER (m.prediction = 1) AS shown_missing,
       count(*) FILTER (z.prediction = 1) AS shown_zero,
       count(*) FILTER (m.prediction != z.prediction) AS flipped
FROM pairs
JOIN margins m ON m.id = 'missing ' || demographic_seq
JOIN margins z ON z.id = 'zero ' || demographic_seq AND z.model_name = m.model_name
JOIN (SELECT model_name, [i.field_name FOR i IN inputs] AS names FROM tree_models) t
  ON t.model_name = m.model_name
GROUP BY 1
