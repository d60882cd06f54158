-- uses: parsed
SELECT seq, arrived_at, uuid, value, token
FROM parsed WHERE topic = 'prediction' AND reason IS NULL
