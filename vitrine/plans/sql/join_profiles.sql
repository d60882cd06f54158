-- uses: demographics, histories
SELECT uuid, d.seq AS demographic_seq, h.seq AS history_seq, age, man, woman,
       n_categories, n_purchases
FROM (SELECT DISTINCT ON (uuid) * FROM demographics ORDER BY seq DESC) d
JOIN (SELECT DISTINCT ON (uuid) * FROM histories ORDER BY seq DESC) h USING (uuid)
