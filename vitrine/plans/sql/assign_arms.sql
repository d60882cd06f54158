-- uses: demographics
SELECT experiment_id, uuid,
       if(left(md5(token || ':' || uuid), 1) < '8', 'treatment', 'control') AS arm,
       min(arrived_at) AS enrolled_at
FROM demographics JOIN experiments ON arrived_at >= starts_at AND arrived_at < ends_at
GROUP BY ALL
