-- uses: pair_maps AS subjects, stored_nodes AS model, margins
SELECT demographic_seq, history_seq, uuid, a.margin AS champion_margin,
       b.margin AS challenger_margin, a.prediction AS value, a.prediction != b.prediction AS differs
FROM pairs
JOIN margins a ON a.id = demographic_seq AND a.model_name = 'champion'
JOIN margins b ON b.id = demographic_seq AND b.model_name = 'challenger'
