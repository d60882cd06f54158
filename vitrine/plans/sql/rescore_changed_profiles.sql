-- uses: weekly_maps AS subjects, champion AS model, margins
SELECT uuid, arg_max(prediction, week_start) AS value, max(week_start) AS week_start,
       count(*)::INT AS scorings, (count(*) FILTER (prediction != previous))::INT AS flips
FROM (SELECT *, lag(prediction) OVER (PARTITION BY uuid ORDER BY week_start) AS previous
      FROM subjects JOIN margins USING (id))
GROUP BY uuid
