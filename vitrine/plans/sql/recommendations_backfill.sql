-- uses: pair_maps AS subjects, live AS model, margins
SELECT demographic_seq, history_seq, uuid, completed_at::DATE AS decided_on, margin,
       prediction AS value, 'exp1' AS token
FROM pairs JOIN margins ON id = demographic_seq
