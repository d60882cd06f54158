-- uses: parsed
-- The valid input messages, numbered per customer, each with its neighbours.
SELECT topic, seq, arrived_at, uuid, payload,
       row_number() OVER w AS n,
       lag(topic) OVER w AS last_topic, lag(arrived_at) OVER w AS last_at,
       lead(topic) OVER w AS next_topic, lead(arrived_at) OVER w AS next_at,
       lead(seq) OVER w AS next_seq
FROM parsed WHERE topic != 'prediction' AND reason IS NULL
WINDOW w AS (PARTITION BY uuid ORDER BY seq, topic)
