SELECT block_hash, log_index, transaction_hash, transaction_index, block_number, address, data,
  to_json(string_split(topics, ','))::VARCHAR AS topics
FROM (SELECT DISTINCT ON (block_hash, log_index) * FROM eth_logs ORDER BY block_hash, log_index)
