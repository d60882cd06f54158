-- uses: customers
SELECT idx, split, feature, value
FROM customers
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (idx, split, gender))))
