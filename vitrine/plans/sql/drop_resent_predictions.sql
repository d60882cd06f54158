-- uses: predictions
SELECT seq, uuid, value, token FROM predictions
WINDOW w AS (PARTITION BY uuid, token ORDER BY seq)
QUALIFY (lag(value) OVER w = value
         AND arrived_at <= lag(arrived_at) OVER w + INTERVAL 60 SECOND) IS NOT true
