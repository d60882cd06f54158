-- uses: adjusted_sample AS sample, arm_test
SELECT experiment_id, stratum AS theta, uplift, z FROM arm_test
