-- uses: arrivals
-- In a run of alternating topics, every second message completes a pair.
SELECT *,
       (n - max(n) FILTER (last_topic IS NULL OR last_topic = topic)
            OVER (PARTITION BY uuid ORDER BY n)) % 2 = 0 AS waited,
       CASE WHEN NOT waited OR next_topic != topic THEN 'paired'
            WHEN next_topic = topic THEN 'replaced'
            ELSE 'pending' END AS fate
FROM arrivals
