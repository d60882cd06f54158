-- uses: stored_nodes
SELECT * FROM stored_nodes WHERE model_name = 'champion'
