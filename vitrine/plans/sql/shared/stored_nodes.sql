SELECT n.*, mean, scale
FROM (SELECT model_name, base_margin, unnest(nodes, recursive := true) FROM tree_models) n
LEFT JOIN (SELECT model_name, unnest(inputs, recursive := true) FROM tree_models) i
  ON i.model_name = n.model_name AND field_name = feature
