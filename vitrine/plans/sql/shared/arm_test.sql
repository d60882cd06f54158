-- The test of each experiment and stratum in sample (experiment_id, stratum, arm, spend).
SELECT experiment_id, stratum,
       count(*) FILTER (arm = 'control') AS n_control,
       count(*) FILTER (arm = 'treatment') AS n_treatment,
       avg(spend) FILTER (arm = 'treatment') - avg(spend) FILTER (arm = 'control') AS uplift,
       uplift / nullif(sqrt(var_samp(spend) FILTER (arm = 'treatment') / n_treatment
                            + var_samp(spend) FILTER (arm = 'control') / n_control), 0) AS z
FROM sample GROUP BY 1, 2
