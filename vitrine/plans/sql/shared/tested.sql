-- uses: examples, customer_maps AS subjects, margins
SELECT idx, gender, age, label, model_name, margin, probability, prediction
FROM examples JOIN margins ON id = idx WHERE split = 'test'
