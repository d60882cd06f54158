-- uses: pairs
SELECT demographic_seq, history_seq, uuid,
       row_number() OVER (PARTITION BY uuid ORDER BY n) AS pair_no, completed_by,
       (epoch_us(completed_at) - epoch_us(opened_at)) // 1000 AS wait_ms
FROM pairs
