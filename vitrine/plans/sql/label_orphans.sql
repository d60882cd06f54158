SELECT DISTINCT coalesce(f.idx, l.idx) AS idx,
       CASE WHEN f.idx IS NULL THEN 'no_features'
            WHEN l.idx IS NULL THEN 'no_label'
            WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label' END AS problem,
       split, label
FROM session_features f FULL JOIN session_labels l ON f.idx = l.idx
WHERE problem IS NOT NULL
