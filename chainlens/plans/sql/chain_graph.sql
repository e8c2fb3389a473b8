-- uses: chain
graph_counts AS (
  SELECT 'vertex' AS element, 'block' AS kind, count(*) AS n FROM blocks_d
  UNION ALL SELECT 'vertex', 'transaction', count(*) FROM txs_d
  UNION ALL SELECT 'vertex', 'address', count(*) FROM all_addresses
  UNION ALL SELECT 'edge', 'precedes', count(*) FROM blocks_d WHERE number > 1
  UNION ALL SELECT 'edge', 'type_succeeds', count(*) FROM blocks_d WHERE number > 1
  UNION ALL SELECT 'edge', 'included_in', count(*) FROM txs_d
  UNION ALL SELECT 'edge', 'includes', count(*) FROM txs_d
  UNION ALL SELECT 'edge', 'inputs_to', count(*) FROM input_rows
  UNION ALL SELECT 'edge', 'outputs_to', count(*) FROM output_rows
)
SELECT element, kind, n AS rows FROM graph_counts WHERE n > 0
