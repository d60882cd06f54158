-- uses: outcomes
SELECT experiment_id, 'all' AS stratum, arm, spend FROM outcomes
