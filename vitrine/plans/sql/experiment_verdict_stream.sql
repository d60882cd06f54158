-- uses: verdicts
SELECT * EXCLUDE (required_size, size_reached) FROM verdicts WHERE n_control + n_treatment > 0
