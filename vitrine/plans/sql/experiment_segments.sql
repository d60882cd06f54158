-- uses: gender_sample AS sample, arm_test
SELECT * RENAME (stratum AS gender) FROM arm_test
