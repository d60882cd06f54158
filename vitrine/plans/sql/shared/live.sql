-- uses: file_nodes
SELECT * FROM file_nodes WHERE model_name = 'live'
