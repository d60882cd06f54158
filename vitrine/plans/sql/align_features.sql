-- uses: pairs, file_inputs
SELECT demographic_seq, history_seq, uuid, input_no, field_name,
       features[field_name] AS raw_value, (raw_value - mean) / scale AS scaled_value
FROM pairs, file_inputs WHERE model_name = 'pilot'
