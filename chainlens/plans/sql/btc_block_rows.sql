-- uses: chain
SELECT CAST(number AS INTEGER) AS height, hash, timestamp AS block_time, transaction_count AS tx_count FROM blocks_d
