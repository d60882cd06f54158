-- uses: predictions
SELECT token, uuid, arg_max(value, seq) AS value, min(seq) AS first_seq, max(seq) AS last_seq
FROM predictions GROUP BY 1, 2
