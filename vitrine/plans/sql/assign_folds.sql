-- uses: folds
SELECT * FROM folds
