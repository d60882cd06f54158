-- uses: pairs
SELECT demographic_seq, history_seq, uuid, age, man, woman, n_categories, n_purchases FROM pairs
