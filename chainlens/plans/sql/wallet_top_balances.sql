-- uses: chain
sizes AS (SELECT cluster_id, count(*) AS num_address FROM clusters GROUP BY cluster_id),
ntx AS (
  SELECT cluster_id, count(*) AS num_tx FROM (SELECT cluster_id, tx_hash FROM sending UNION SELECT cluster_id, tx_hash FROM receiving) GROUP BY cluster_id
),
sp AS (SELECT cluster_id, sum(satoshi) AS sat, sum(usd) AS usd FROM sending GROUP BY cluster_id),
rc AS (SELECT cluster_id, sum(satoshi) AS sat, sum(usd) AS usd FROM receiving GROUP BY cluster_id),
balances AS (
  SELECT z.cluster_id, CAST(z.num_address AS INTEGER) AS num_address, CAST(coalesce(n.num_tx, 0) AS INTEGER) AS num_tx,
    CAST(coalesce(rc.sat, 0) AS BIGINT) AS total_received, CAST(coalesce(sp.sat, 0) AS BIGINT) AS total_spent,
    CAST(coalesce(rc.sat, 0) - coalesce(sp.sat, 0) AS BIGINT) AS btc_balance,
    CAST(coalesce(rc.usd, 0) - coalesce(sp.usd, 0) AS DECIMAL(30,12)) AS usd_balance
  FROM sizes z LEFT JOIN ntx n USING (cluster_id) LEFT JOIN sp USING (cluster_id) LEFT JOIN rc USING (cluster_id)
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY btc_balance DESC, cluster_id) AS INTEGER) AS rank, * FROM balances
)
SELECT * FROM ranked WHERE rank <= 100
