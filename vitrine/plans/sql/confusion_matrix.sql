-- uses: champion AS model, tested
SELECT label, prediction, count(idx) AS examples
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(label, prediction)
LEFT JOIN tested USING (label, prediction)
GROUP BY 1, 2
