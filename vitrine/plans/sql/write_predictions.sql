-- uses: participants, customer_maps AS subjects, champion AS model, margins
SELECT experiment_id, uuid,
       printf('{"uuid":%d,"value":%d,"token":%s}', uuid, prediction, to_json(token)::VARCHAR)
           AS message
FROM participants JOIN margins ON id = uuid WHERE arm = 'treatment'
