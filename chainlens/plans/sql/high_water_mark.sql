SELECT max(block_number) AS max_block, count(DISTINCT hash) AS rows FROM btc_txs
