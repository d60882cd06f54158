WITH lines AS (
    SELECT *, split_part(file_name, '/', 1) AS folder, regexp_replace(line_text, '\r$', '') AS text,
           arg_min(text, line_no) OVER (PARTITION BY file_name) AS header,
           list_transform(string_split(text, ','),
                          lambda c: regexp_replace(c, '^"(.*)"$', '\1')) AS cells
    FROM csv_lines
), checked AS (
    SELECT *, substr(folder, 3) AS split,
           if(regexp_full_match(cells[1], '[+-]?\d+'), try_cast(cells[1] AS BIGINT), NULL) AS idx,
           CASE WHEN len(cells) != len(string_split(header, ',')) THEN 'cell_count'
                WHEN idx IS NULL THEN 'bad_key'
                WHEN NOT list_bool_and(list_transform(cells[2:], lambda c: c = ''
                    OR regexp_full_match(c, '[+-]?\d+') AND try_cast(c AS INT) IS NOT NULL))
                THEN 'bad_cell' END AS fault
    FROM lines WHERE text NOT IN ('', header)
)
SELECT *,
       coalesce(fault, if(row_number() OVER (
           PARTITION BY folder, idx, fault ORDER BY file_name DESC, line_no DESC) > 1,
           'superseded', NULL)) AS reason
FROM checked
