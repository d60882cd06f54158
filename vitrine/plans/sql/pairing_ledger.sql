-- uses: fates
SELECT days.*,
       (SELECT count(*) FROM fates f
        WHERE f.topic = days.topic AND waited AND f.arrived_at::DATE <= arrived_on
          AND (next_at IS NULL OR next_at::DATE > arrived_on)) AS backlog
FROM (SELECT topic, parsed.arrived_at::DATE AS arrived_on,
             count(*) AS received, count(reason) AS invalid,
             count(*) FILTER (fate = 'paired') AS paired,
             count(*) FILTER (fate = 'replaced') AS replaced,
             count(*) FILTER (fate = 'pending') AS pending
      FROM parsed LEFT JOIN fates USING (topic, seq)
      WHERE topic != 'prediction' GROUP BY 1, 2) days
