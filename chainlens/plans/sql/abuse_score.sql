-- uses: risk
SELECT address, reports, score FROM abuse
