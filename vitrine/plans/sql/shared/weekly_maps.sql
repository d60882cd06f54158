-- uses: arrivals, demographics, histories
WITH weeks AS (
    SELECT uuid, date_trunc('week', arrived_at)::DATE AS week_start,
           max(max(seq) FILTER (topic = 'demographic')) OVER w AS demographic_seq,
           max(max(seq) FILTER (topic = 'history')) OVER w AS history_seq
    FROM arrivals GROUP BY 1, 2 WINDOW w AS (PARTITION BY uuid ORDER BY week_start)
)
SELECT weeks.uuid || ' ' || week_start AS id, weeks.uuid, week_start,
       map_concat(MAP {'age': age, 'man': man, 'woman': woman}, products) AS features
FROM weeks JOIN demographics d ON d.seq = demographic_seq JOIN histories h ON h.seq = history_seq
