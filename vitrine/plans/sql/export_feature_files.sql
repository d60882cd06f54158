-- uses: demographics, counted
WITH latest AS (SELECT DISTINCT ON (uuid) * FROM demographics ORDER BY seq DESC),
     bought AS (SELECT uuid, histogram(category) AS counts FROM counted GROUP BY uuid)
SELECT uuid AS idx, age, man, woman,
       unnest(cast_to_type(
           to_json(map_from_entries(list_transform(
               range(1, 49), lambda n: ('cat' || n, coalesce(counts['cat' || n], 0))))),
           (SELECT f FROM (SELECT COLUMNS('cat') FROM session_features) f LIMIT 1)))
FROM latest LEFT JOIN bought USING (uuid)
