-- uses: pairs
SELECT demographic_seq, history_seq, uuid,
       unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS feature_value
FROM pairs
