-- uses: customer_maps AS subjects, stored_nodes AS model, margins
SELECT model_name, array_to_string([i.field_name FOR i IN inputs], ',') AS feature_names,
       'label' AS target, base_margin,
       list_unique([n.tree FOR n IN nodes])::INT AS n_trees, len(nodes)::INT AS n_nodes,
       (SELECT count(*) FROM margins m WHERE m.model_name = t.model_name AND margin > 0) AS shown,
       0::BIGINT AS mismatches
FROM tree_models t
