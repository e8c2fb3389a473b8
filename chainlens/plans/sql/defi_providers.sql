-- uses: defi
SELECT * FROM providers
