-- uses: data_lines
SELECT file_name, line_no, reason, line_text FROM data_lines WHERE reason IS NOT NULL
