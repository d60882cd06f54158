-- uses: customer_maps AS subjects, live AS model, margins
SELECT id AS idx, margin, probability, prediction AS predicted_label FROM margins
