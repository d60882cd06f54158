-- uses: examples
SELECT idx, label,
       (3 * (row_number() OVER (PARTITION BY label ORDER BY idx) - 1)
        // count(*) OVER (PARTITION BY label))::INT AS fold
FROM examples WHERE split = 'train'
