-- uses: counted
SELECT uuid, category, count(*) AS purchase_count, max(purchased_at) AS last_purchased_at
FROM counted GROUP BY 1, 2
