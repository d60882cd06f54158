-- uses: parsed
SELECT seq, arrived_at, uuid, products, n_categories, n_purchases
FROM parsed WHERE topic = 'history' AND reason IS NULL
