-- uses: counted
SELECT uuid, category, count(*) AS purchase_count FROM counted GROUP BY 1, 2
