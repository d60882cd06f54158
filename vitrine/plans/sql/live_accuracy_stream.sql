-- uses: predictions
SELECT token, arrived_at::DATE AS arrived_on, count(*) AS decisions, count(label) AS labelled,
       count(*) FILTER (value = label) AS correct, correct / nullif(labelled, 0) AS accuracy
FROM predictions
LEFT JOIN (SELECT DISTINCT * FROM session_labels WHERE label IN (0, 1)) ON idx = uuid
GROUP BY 1, 2
