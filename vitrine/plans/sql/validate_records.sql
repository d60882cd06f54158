-- uses: parsed
SELECT topic, seq, reason, payload FROM parsed WHERE reason IS NOT NULL
