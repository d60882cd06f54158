-- uses: outcomes, predictions
SELECT experiment_id, arm,
       coalesce((SELECT arg_min(if(value = 1, 'show', 'hide'), seq) FROM predictions p
                 WHERE p.uuid = o.uuid AND p.token = o.token AND arrived_at < ends_at), 'none')
           AS decision,
       count(*) AS participants, sum(spend)::DECIMAL(20, 2) AS total_spend, avg(spend) AS mean_spend
FROM outcomes o GROUP BY 1, 2, 3
