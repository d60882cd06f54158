SELECT experiment_id, uuid, token, starts_at, ends_at,
       min(arm) AS arm, min(enrolled_at) AS entered_at
FROM enrolments e JOIN experiments USING (experiment_id)
WHERE e.arm IN ('control', 'treatment')
GROUP BY ALL HAVING count(DISTINCT e.arm) = 1
