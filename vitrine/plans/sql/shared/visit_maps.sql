-- uses: demographics, counted
SELECT seq AS id, d.uuid, count(category) AS n_purchases,
       count(DISTINCT category)::INT AS n_categories,
       map_concat(
           map_from_entries(list_transform(range(1, 49), lambda n: ('cat' || n, 0))),
           coalesce(histogram(category) FILTER (regexp_full_match(category, 'cat\d+')), MAP {})
               ::MAP(VARCHAR, INT),
           MAP {'age': age, 'man': man, 'woman': woman}) AS features
FROM demographics d LEFT JOIN counted c ON c.uuid = d.uuid AND loaded_at <= arrived_at
GROUP BY seq, d.uuid, age, man, woman
