-- uses: pairs
-- Each pair twice: as it is, and with a zero for every absent model input.
SELECT 'missing ' || demographic_seq AS id, features FROM pairs
UNION ALL
SELECT 'zero ' || demographic_seq, map_concat(zeros, features)
FROM pairs, (SELECT map_from_entries(list(DISTINCT (name, 0))) AS zeros
             FROM (SELECT unnest(inputs).field_name AS name FROM tree_models))
