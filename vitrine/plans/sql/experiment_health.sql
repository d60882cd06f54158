-- uses: participants
WITH enrolled AS (
    SELECT experiment_id, uuid, count(DISTINCT arm) FILTER (arm IN ('control', 'treatment')) AS arms
    FROM enrolments GROUP BY 1, 2
), sharing AS (
    SELECT DISTINCT a.experiment_id, uuid, true AS is_shared
    FROM participants a JOIN participants b USING (uuid)
    WHERE a.experiment_id != b.experiment_id AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
)
SELECT experiment_id,
       count(*) FILTER (arm = 'control') AS n_control,
       count(*) FILTER (arm = 'treatment') AS n_treatment,
       count(*) FILTER (arms = 2) AS both_arms, count(*) FILTER (arms = 0) AS no_arm,
       count(is_shared) AS shared,
       pow(n_treatment - n_control, 2) / nullif(n_treatment + n_control, 0) AS chi2,
       coalesce(chi2 > 10.828, false) AS uneven
FROM experiments
LEFT JOIN enrolled USING (experiment_id)
LEFT JOIN participants USING (experiment_id, uuid)
LEFT JOIN sharing USING (experiment_id, uuid)
GROUP BY experiment_id
