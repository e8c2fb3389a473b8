-- uses: chain labels
kinds AS (SELECT DISTINCT cluster_id AS other, category FROM all_label_rows JOIN clusters USING (address) WHERE category <> ''),
moved AS (
  SELECT r.tx_hash, s.cluster_id AS wallet_out, r.cluster_id AS wallet_in, r.satoshi, r.usd
  FROM sending s JOIN receiving r USING (tx_hash) WHERE s.cluster_id <> r.cluster_id
),
sides AS (
  SELECT wallet_in AS cluster_id, wallet_out AS other, tx_hash, satoshi AS rs, usd AS ru, 0::HUGEINT AS ss, 0::DECIMAL(30,12) AS su FROM moved
  UNION ALL SELECT wallet_out, wallet_in, tx_hash, 0::HUGEINT, 0::DECIMAL(30,12), satoshi, usd FROM moved
)
SELECT cluster_id, category, sum(rs) AS received_satoshi, sum(ru) AS received_usd, sum(ss) AS sent_satoshi, sum(su) AS sent_usd,
  count(DISTINCT tx_hash) AS transactions, count(DISTINCT other) AS counterparties
FROM sides JOIN kinds USING (other) GROUP BY cluster_id, category
