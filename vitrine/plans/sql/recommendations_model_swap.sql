-- uses: pair_maps AS subjects, file_nodes AS model, margins
SELECT demographic_seq, history_seq, uuid, model_name,
       if(model_name = 'pilot', 'exp1', 'exp2') AS token, prediction AS value
FROM pairs JOIN margins ON id = demographic_seq
WHERE model_name = if(completed_at < '2025-03-17', 'pilot', 'live')
