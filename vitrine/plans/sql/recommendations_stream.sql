-- uses: pair_maps AS subjects, live AS model, margins
SELECT demographic_seq, history_seq, uuid, prediction AS value,
       printf('{"uuid":%d,"value":%d,"token":"exp1"}', uuid, prediction) AS message
FROM pairs JOIN margins ON id = demographic_seq
