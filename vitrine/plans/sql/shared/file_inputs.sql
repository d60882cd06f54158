WITH fields AS (
    SELECT model_name, pmml,
           regexp_extract_all(split_part(pmml, '</MiningSchema>', 1),
                              '<MiningField name="([^"]*)"/>', 1) AS names
    FROM model_files WHERE contains(pmml, '<MiningModel') AND contains(pmml, '</PMML>')
), numbered AS (
    SELECT *, unnest(names) AS field_name, (generate_subscripts(names, 1) - 1)::INT AS input_no
    FROM fields
)
SELECT model_name, field_name, input_no,
       regexp_extract_all(
           split_part(split_part(pmml, '<DerivedField name="scaled_' || field_name || '"', 2),
                      '</DerivedField>', 1),
           '<Constant>([^<]*)', 1)::DOUBLE[] AS constants,
       coalesce(constants[1], 0) AS mean,
       coalesce(constants[2], 1) AS scale
FROM numbered
