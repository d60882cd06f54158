-- uses: stored_nodes AS model, tested
SELECT model_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
FROM (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY margin)
                + (count(*) OVER (PARTITION BY model_name, margin) - 1) / 2 AS mid_rank
      FROM tested)
GROUP BY model_name
