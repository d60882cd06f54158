-- uses: outcomes
SELECT experiment_id, uuid, arm, entered_at, n_purchases, spend::DECIMAL(20, 2) AS spend
FROM outcomes
