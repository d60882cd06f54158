-- uses: examples, customer_maps AS subjects, stored_nodes AS model, leaves
SELECT split, tree + 1 AS n_trees, avg(-ln(if(label = 1, p, 1 - p))) AS log_loss,
       avg((label = (margin > 0)::INT)::INT) AS accuracy
FROM (SELECT id, tree, base_margin + sum(leaf) OVER (PARTITION BY id ORDER BY tree) AS margin,
             least(greatest(1 / (1 + exp(-margin)), 1e-15), 1 - 1e-15) AS p
      FROM leaves WHERE model_name = 'challenger')
JOIN examples ON idx = id
GROUP BY 1, 2
