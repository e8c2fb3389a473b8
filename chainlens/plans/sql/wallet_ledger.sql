-- uses: chain
k AS (SELECT cluster_id, tx_hash, 'Sending' AS tx_type FROM sending UNION ALL SELECT cluster_id, tx_hash, 'Receiving' FROM receiving)
SELECT k.cluster_id, k.tx_hash, k.tx_type, t.block_number, t.input_value, t.output_value, t.is_coinbase, t.input_count,
  t.output_count, t.input_usd_value, t.output_usd_value, t.timestamp
FROM k JOIN tx_rows t ON t.hash = k.tx_hash
