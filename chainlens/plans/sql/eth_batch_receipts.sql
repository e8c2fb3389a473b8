b AS (SELECT DISTINCT block_number FROM eth_transactions),
mid AS (SELECT block_number FROM (SELECT block_number, row_number() OVER (ORDER BY block_number) AS k, count(*) OVER () AS n FROM b) WHERE k = (n + 1) // 2),
batch AS (
  SELECT DISTINCT hash FROM eth_transactions
  WHERE block_number > (SELECT min(block_number) FROM eth_transactions) AND block_number <= (SELECT block_number FROM mid)
)
SELECT DISTINCT ON (transaction_hash) transaction_hash, transaction_index, block_hash, block_number, cumulative_gas_used, gas_used,
  contract_address, root, status, effective_gas_price
FROM eth_receipts WHERE transaction_hash IN (SELECT hash FROM batch) ORDER BY transaction_hash
