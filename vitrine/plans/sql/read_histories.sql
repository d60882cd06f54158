-- uses: histories
SELECT seq, uuid, unnest(map_keys(products)) AS category,
       unnest(map_values(products)) AS purchase_count
FROM histories
UNION ALL
SELECT seq, uuid, NULL, NULL FROM histories WHERE n_categories = 0
