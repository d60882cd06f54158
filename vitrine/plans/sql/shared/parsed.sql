-- Every message of the three topics with its members, and the reason if it is invalid.
WITH log AS (
    SELECT 'demographic' AS topic, * FROM demographic_messages
    UNION ALL SELECT 'history', * FROM history_messages
    UNION ALL SELECT 'prediction', * FROM prediction_messages
), objects AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS doc
    FROM log
), members AS (
    SELECT *,
           list_transform(
               json_extract(doc, ['uuid', 'age', 'man', 'woman', 'value']),
               lambda j: CASE WHEN regexp_full_match(j, '-?\d+') THEN j::VARCHAR END) AS digits,
           coalesce(nullif(doc -> 'products', 'null'), '{}') AS listing
    FROM objects
), typed AS (
    SELECT * EXCLUDE (digits, listing),
           try_cast(digits[1] AS BIGINT) AS uuid,
           try_cast(digits[2] AS INT) AS age,
           try_cast(digits[3] AS INT) AS man,
           try_cast(digits[4] AS INT) AS woman,
           try_cast(digits[5] AS INT) AS value,
           CASE WHEN json_type(doc -> 'token') = 'VARCHAR' THEN doc ->> 'token' END AS token,
           CASE WHEN topic = 'history' AND json_type(listing) = 'OBJECT' AND 0 = len(list_filter(
                    json_extract(listing, '$.*'),
                    lambda j: (regexp_full_match(j, '-?\d+')
                               AND try_cast(j::VARCHAR AS INT) IS NOT NULL) IS NOT true))
                THEN map_from_entries(list_filter(
                    list_zip(json_keys(listing), json_extract(listing, '$.*')::INT[]),
                    lambda entry, i: NOT list_contains(json_keys(listing)[i + 1:], entry[1])))
           END AS products
    FROM members
)
SELECT *,
       cardinality(products)::INT AS n_categories,
       list_sum([0] || map_values(products))::BIGINT AS n_purchases,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN uuid IS NULL THEN 'bad_key'
            WHEN topic = 'demographic' AND (age IS NULL OR man IS NULL OR woman IS NULL)
              OR topic = 'history' AND products IS NULL
              OR topic = 'prediction' AND (value IS NULL OR token IS NULL) THEN 'bad_field'
       END AS reason
FROM typed
