-- uses: customers
SELECT * FROM customers JOIN (SELECT DISTINCT * FROM session_labels) USING (idx)
WHERE label IN (0, 1)
