-- uses: visit_maps AS subjects, champion AS model, margins
SELECT id AS seq, uuid, n_purchases, n_categories, margin, prediction AS value
FROM subjects JOIN margins USING (id)
