-- uses: arrivals AS all_arrivals
-- The arrivals as a job sees them that starts on 17 March.
SELECT * REPLACE (if(last_at >= '2025-03-17', last_topic, NULL) AS last_topic)
FROM all_arrivals WHERE arrived_at >= '2025-03-17'
