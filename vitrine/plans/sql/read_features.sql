-- uses: data_lines
SELECT split, idx, unnest(row)
FROM (SELECT split, idx,
             cast_to_type(
                 to_json(map(string_split(header, ',')[2:],
                             list_transform(cells[2:], lambda c: try_cast(c AS INT)))),
                 (SELECT f FROM (SELECT * EXCLUDE (idx, split) FROM session_features) f LIMIT 1)
             ) AS row
      FROM data_lines WHERE folder LIKE 'X%' AND reason IS NULL)
