-- uses: examples
SELECT * EXCLUDE (gender) FROM examples
