-- uses: champion AS model, class_metrics
SELECT class::VARCHAR AS class, precision, recall, f1, support FROM class_metrics
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM class_metrics
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM class_metrics
UNION ALL
SELECT 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM class_metrics
