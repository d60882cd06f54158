-- uses: predictions
WITH credited AS (
    SELECT purchase_id, amount, max(seq) AS seq
    FROM purchases JOIN predictions USING (uuid) WHERE arrived_at <= purchased_at GROUP BY 1, 2
)
SELECT seq, uuid, value, token, count(purchase_id) AS n_purchases,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM predictions LEFT JOIN credited USING (seq) GROUP BY ALL
