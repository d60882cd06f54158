-- uses: verdicts
SELECT * FROM verdicts
