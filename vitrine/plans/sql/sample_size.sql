-- uses: customers, normal_quantiles
SELECT coalesce(s.gender, 'all') AS gender, count(*) AS customers, avg(spend) AS mean_spend,
       stddev_samp(spend) AS sigma,
       ceil(2 * var_samp(spend) / pow(0.7, 2) * (
           SELECT pow(sum(quantile), 2) FROM normal_quantiles WHERE level IN (0.95, 0.8)
       ))::BIGINT AS required_size
FROM (SELECT gender, coalesce(sum(amount), 0) AS spend
      FROM customers
      LEFT JOIN (SELECT DISTINCT * FROM purchases
                 WHERE purchased_at < (SELECT min(starts_at) FROM experiments)) ON uuid = idx
      GROUP BY idx, gender) s
GROUP BY ROLLUP (s.gender)
