-- uses: demographics, histories
SELECT 'demographic' AS topic, seq, arrived_at::DATE AS arrived_on, uuid, age, man, woman
FROM demographics
UNION ALL BY NAME
SELECT 'history' AS topic, seq, arrived_at::DATE AS arrived_on, uuid, n_categories, n_purchases
FROM histories
