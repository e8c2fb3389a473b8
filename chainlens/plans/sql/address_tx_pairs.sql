-- uses: chain
SELECT address, tx_hash FROM input_rows UNION SELECT address, tx_hash FROM output_rows
