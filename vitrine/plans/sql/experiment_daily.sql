-- uses: daily_sample AS sample, arm_test
SELECT * RENAME (stratum AS as_of) FROM arm_test
