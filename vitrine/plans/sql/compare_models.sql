-- uses: stored_nodes AS model, class_metrics
SELECT model_name, sum(support)::BIGINT AS examples, sum(hits) / sum(support) AS accuracy,
       avg(f1) AS macro_f1, weighted_avg(f1, support) AS weighted_f1,
       (SELECT avg(-ln(least(greatest(if(label = 1, probability, 1 - probability), 1e-15),
                             1 - 1e-15)))
        FROM tested t WHERE t.model_name = c.model_name) AS log_loss
FROM class_metrics c GROUP BY model_name
