-- uses: tested
SELECT model_name, class,
       count(*) FILTER (label = class) AS support,
       count(*) FILTER (prediction = class) AS predicted,
       count(*) FILTER (label = class AND prediction = class) AS hits,
       hits / greatest(predicted, 1) AS precision,
       hits / greatest(support, 1) AS recall,
       2 * hits / (support + predicted) AS f1
FROM tested, range(2) classes(class)
GROUP BY 1, 2 HAVING support + predicted > 0
