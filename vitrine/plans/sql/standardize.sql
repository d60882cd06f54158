SELECT idx, split,
       (COLUMNS('age|man|cat') - avg(COLUMNS('age|man|cat')) FILTER (split = 'train') OVER ())
       / ifnull(nullif(stddev_pop(COLUMNS('age|man|cat')) FILTER (split = 'train') OVER (), 0), 1)
FROM (SELECT DISTINCT * FROM session_features)
