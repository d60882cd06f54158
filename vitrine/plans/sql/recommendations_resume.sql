-- uses: pair_maps AS subjects, pilot AS model, margins
SELECT demographic_seq, history_seq, uuid, prediction AS value,
       if(completed_at < '2025-03-17', 1, 2) AS run_no,
       opened_at < '2025-03-17' AND run_no = 2 AS carried
FROM pairs JOIN margins ON id = demographic_seq
