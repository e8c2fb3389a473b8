-- uses: chain
SELECT tx_hash, index, value, type AS address_type, to_json(addresses)::VARCHAR AS addresses, CAST(o.block_number AS INTEGER) AS block_number, is_coinbase
FROM out_entries o JOIN (SELECT hash, is_coinbase FROM txs_d) t ON t.hash = o.tx_hash
WHERE type <> 'nulldata' AND (tx_hash, index) NOT IN (SELECT (spent_tx_hash, spent_output_index) FROM in_raw)
