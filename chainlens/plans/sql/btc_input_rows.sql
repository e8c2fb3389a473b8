-- uses: chain
SELECT * FROM input_rows
