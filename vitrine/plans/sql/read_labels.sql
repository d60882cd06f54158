-- uses: data_lines
SELECT split, idx, try_cast(cells[2] AS INT) AS label
FROM data_lines WHERE folder LIKE 'y%' AND reason IS NULL
