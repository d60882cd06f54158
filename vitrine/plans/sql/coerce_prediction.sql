-- uses: parsed
SELECT seq, uuid, coalesce(read, 0) AS value, read IS NULL AS defaulted, token
FROM (SELECT *, if(regexp_full_match(doc ->> 'value', '[+-]?[0-9]+'),
                   try_cast(doc ->> 'value' AS INT), NULL) AS read
      FROM parsed WHERE topic = 'prediction' AND uuid IS NOT NULL)
