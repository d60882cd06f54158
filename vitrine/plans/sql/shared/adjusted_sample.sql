-- uses: outcomes
SELECT experiment_id, arm,
       coalesce(covar_samp(o.spend, prior_spend) OVER w
                / nullif(var_samp(prior_spend) OVER w, 0), 0) AS stratum,
       o.spend - stratum * (prior_spend - avg(prior_spend) OVER w) AS spend
FROM outcomes o WINDOW w AS (PARTITION BY experiment_id)
