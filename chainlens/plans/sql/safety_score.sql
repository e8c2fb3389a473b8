-- uses: risk
SELECT address, pages, score FROM safety
