-- uses: late_arrivals AS arrivals, pair_maps AS subjects, pilot AS model, margins
SELECT demographic_seq, history_seq, uuid, prediction AS value,
       printf('{"uuid":%d,"value":%d,"token":null}', uuid, prediction) AS message
FROM pairs JOIN margins ON id = demographic_seq
