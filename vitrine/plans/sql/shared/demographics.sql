-- uses: parsed
SELECT seq, arrived_at, uuid, age, man, woman
FROM parsed WHERE topic = 'demographic' AND reason IS NULL
