-- uses: customer_maps AS subjects, champion AS model, margins
SELECT id AS idx, margin, probability, prediction FROM margins
