-- uses: defi
SELECT * FROM protocols
