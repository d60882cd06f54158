-- uses: fates
SELECT uuid, topic, seq, payload,
       n - 1 - coalesce(max(n) FILTER (fate = 'paired') OVER (PARTITION BY uuid), 0) AS replaced
FROM fates QUALIFY fate = 'pending'
