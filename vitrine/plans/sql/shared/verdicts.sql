-- uses: whole_sample AS sample, arm_test, normal_quantiles
SELECT experiment_id,
       ceil(2 * 225 * pow(a.quantile + b.quantile, 2) / pow(effect_size, 2))::BIGINT
           AS required_size,
       coalesce(t.n_control, 0) AS n_control,
       coalesce(t.n_treatment, 0) AS n_treatment,
       coalesce(least(t.n_control, t.n_treatment), 0) >= planned_size AS size_reached,
       uplift, z, coalesce(z > a.quantile, false)::INT AS success
FROM experiments
LEFT JOIN arm_test t USING (experiment_id)
JOIN normal_quantiles a ON a.level = 1 - significance
JOIN normal_quantiles b ON b.level = target_power
