-- uses: file_nodes
SELECT * EXCLUDE (base_margin) FROM file_nodes
