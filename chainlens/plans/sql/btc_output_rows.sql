-- uses: chain
SELECT * FROM output_rows
