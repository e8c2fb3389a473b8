-- uses: chain
heights AS (SELECT DISTINCT block_number AS h FROM txs_d),
middle AS (SELECT h FROM heights ORDER BY h LIMIT 1 OFFSET (SELECT (count(*) - 1) // 2 FROM heights)),
old_in AS (SELECT DISTINCT tx_hash, address FROM input_rows WHERE block_number <= (SELECT h FROM middle)),
old_links AS (SELECT DISTINCT a.address AS a, b.anchor AS b FROM old_in a JOIN (SELECT tx_hash, min(address) AS anchor FROM old_in GROUP BY tx_hash) b USING (tx_hash)),
old_pairs AS (SELECT a, b FROM old_links UNION SELECT b, a FROM old_links),
old_reach(node, comp) AS (
  SELECT a, a FROM old_pairs
  UNION
  SELECT p.b, r.comp FROM old_reach r JOIN old_pairs p ON r.node = p.a WHERE r.comp < p.b
),
old_roots AS (SELECT node AS address, min(comp) AS root FROM old_reach GROUP BY node),
old_addresses AS (SELECT address FROM old_in UNION SELECT address FROM output_rows WHERE block_number <= (SELECT h FROM middle)),
old_clusters AS (SELECT address, coalesce(root, address) AS old_id FROM old_addresses LEFT JOIN old_roots USING (address)),
pairs AS (SELECT old_id, cluster_id, count(*) AS n FROM old_clusters JOIN clusters USING (address) GROUP BY ALL)
SELECT old_id AS old_cluster_id, cluster_id AS new_cluster_id, n AS old_addresses, s.size AS new_addresses,
  count(*) OVER (PARTITION BY cluster_id) AS merged_wallets
FROM pairs JOIN (SELECT cluster_id, count(*) AS size FROM clusters GROUP BY cluster_id) s USING (cluster_id)
