-- uses: defi
named AS (SELECT gecko_id, lower(contract) AS contract FROM protocols WHERE contract <> ''),
calls AS (
  SELECT DISTINCT ON (hash) lower(to_address) AS contract, hash, from_address, value, t.block_number, r.status,
    CAST(r.gas_used AS DECIMAL(19,0)) * CAST(r.effective_gas_price AS DECIMAL(19,0)) AS fee
  FROM eth_transactions t LEFT JOIN (SELECT DISTINCT ON (transaction_hash) * FROM eth_receipts) r ON r.transaction_hash = t.hash
)
SELECT gecko_id, n.contract, count(hash) AS transactions, count(DISTINCT from_address) AS users, count(hash) FILTER (status = 0) AS failed,
  coalesce(sum(value) FILTER (status = 1), 0) AS value_wei, coalesce(sum(fee), 0) AS fee_wei,
  (SELECT count(*) FROM (SELECT DISTINCT block_hash, log_index FROM eth_logs WHERE lower(address) = n.contract)) AS events,
  min(block_number) AS first_block, max(block_number) AS last_block
FROM named n LEFT JOIN calls c ON c.contract = n.contract GROUP BY gecko_id, n.contract
