-- uses: pairs
SELECT demographic_seq, history_seq, uuid, date_trunc('week', completed_at)::DATE AS week_start,
       opened_at < week_start AS carried
FROM pairs
