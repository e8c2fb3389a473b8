-- uses: risk
SELECT address, score FROM risk
