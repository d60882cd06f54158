-- uses: parsed
SELECT topic, count(seq) AS messages, count(reason) AS invalid,
       min(seq) FILTER (reason IS NOT NULL) AS first_invalid_seq,
       invalid = 0 AS accepted, if(accepted, messages, 0) AS loaded
FROM (VALUES ('demographic'), ('history')) topics(topic) LEFT JOIN parsed USING (topic)
GROUP BY topic
