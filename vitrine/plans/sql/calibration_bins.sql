-- uses: stored_nodes AS model, tested
SELECT model_name, least(floor(10 * probability), 9)::INT AS bin, count(*) AS examples,
       avg(probability) AS mean_probability, avg(label) AS positive_rate,
       avg(pow(probability - label, 2)) AS brier
FROM tested GROUP BY 1, 2
