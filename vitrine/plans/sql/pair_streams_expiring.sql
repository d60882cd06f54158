-- uses: arrivals
SELECT topic, seq, uuid,
       CASE WHEN coalesce(next_at, max(arrived_at) OVER ()) > arrived_at + INTERVAL 1 HOUR
            THEN 'expired'
            WHEN next_topic != topic THEN 'paired' END AS outcome,
       if(outcome = 'paired', next_seq, NULL) AS partner_seq
FROM arrivals
QUALIFY outcome IS NOT NULL AND (n - max(n) FILTER (
    last_topic IS NULL OR last_topic = topic OR arrived_at > last_at + INTERVAL 1 HOUR
) OVER (PARTITION BY uuid ORDER BY n)) % 2 = 0
