-- uses: chain
SELECT r.tx_hash, r.index, r.spent_tx_hash, r.spent_output_index, to_json(o.addresses)::VARCHAR AS addresses, o.type, o.value,
  o.required_signatures,
  CASE WHEN count(o.value) OVER t = count(*) OVER t THEN sum(o.value) OVER t END AS input_value,
  CASE WHEN count(o.value) OVER t = count(*) OVER t THEN sum(o.value) OVER t END - r.output_value AS fee
FROM in_raw r LEFT JOIN out_entries o ON o.tx_hash = r.spent_tx_hash AND o.index = r.spent_output_index
WHERE NOT r.resolved
WINDOW t AS (PARTITION BY r.tx_hash)
