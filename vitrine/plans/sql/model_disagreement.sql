-- uses: stored_nodes AS model, tested
SELECT a.model_name AS model_a, b.model_name AS model_b,
       count(*) FILTER (a.prediction = label AND b.prediction = label) AS both_right,
       count(*) FILTER (a.prediction = label AND b.prediction != label) AS only_a_right,
       count(*) FILTER (a.prediction != label AND b.prediction = label) AS only_b_right,
       count(*) FILTER (a.prediction != label AND b.prediction != label) AS both_wrong,
       pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS chi2,
       CASE WHEN chi2 > 3.841459 THEN if(only_a_right > only_b_right, model_a, model_b) END AS better
FROM tested a JOIN tested b USING (idx, label)
WHERE a.model_name < b.model_name GROUP BY 1, 2
