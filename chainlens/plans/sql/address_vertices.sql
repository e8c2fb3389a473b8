-- uses: chain
e AS (
  SELECT o.tx_hash, t.block_number, t.index AS tx_index, 0 AS side, o.index AS position, unnest(o.addresses) AS address, o.type
  FROM out_entries o JOIN txs_d t ON t.hash = o.tx_hash
  UNION ALL
  SELECT i.tx_hash, t.block_number, t.index, 1, i.index, unnest(i.addresses), i.type
  FROM in_entries i JOIN txs_d t ON t.hash = i.tx_hash
)
SELECT 'btc_addresses/' || address AS id, address, arg_min(type, (block_number, tx_index, side, position, tx_hash)) AS type
FROM e GROUP BY address
