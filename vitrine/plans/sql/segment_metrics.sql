-- uses: champion AS model, tested
SELECT coalesce(t.gender, 'all') AS gender, coalesce(band, 'all') AS age_band, count(*) AS examples,
       avg(prediction) AS show_rate, avg((prediction = label)::INT) AS accuracy,
       sum(prediction * label) / greatest(sum(prediction), 1) AS precision,
       sum(prediction * label) / greatest(sum(label), 1) AS recall
FROM (SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 35 THEN 'under_35'
                     WHEN age < 55 THEN '35_to_54' ELSE 'over_54' END AS band
      FROM tested) t
GROUP BY CUBE (t.gender, band)
