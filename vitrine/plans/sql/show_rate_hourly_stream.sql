-- uses: predictions
SELECT token, date_trunc('hour', arrived_at) AS hour_start, count(*) AS decisions,
       count(*) FILTER (value = 1) AS shown, shown / decisions AS show_rate
FROM predictions GROUP BY 1, 2
