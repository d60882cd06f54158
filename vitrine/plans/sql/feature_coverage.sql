-- uses: pairs
SELECT feature, count(demographic_seq) AS pairs_with,
       (SELECT count(*) FROM pairs) - count(demographic_seq) AS pairs_without,
       count(model_name)::INT AS models
FROM (SELECT demographic_seq, unnest(map_keys(features)) AS feature FROM pairs
      UNION ALL BY NAME
      SELECT model_name, unnest(inputs).field_name AS feature FROM tree_models)
GROUP BY feature
