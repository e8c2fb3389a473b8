-- uses: chain
SELECT * FROM tx_rows
