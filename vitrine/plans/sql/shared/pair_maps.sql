-- uses: pairs
SELECT demographic_seq AS id, features FROM pairs
