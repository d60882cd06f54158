-- uses: arrivals
SELECT topic, uuid, count(*) AS messages, (sum(messages) OVER (PARTITION BY topic))::BIGINT AS total
FROM arrivals GROUP BY 1, 2 QUALIFY messages >= 0.002::DOUBLE * total
