-- uses: chain labels risk
hist AS (
  SELECT c.cluster_id, l.label, l.category FROM all_label_rows l JOIN clusters c USING (address)
),
lj AS (SELECT cluster_id, string_agg(label, ',') AS j FROM hist WHERE label IS NOT NULL GROUP BY cluster_id),
lp AS (SELECT cluster_id, unnest(string_split(j, ',')) AS piece FROM lj WHERE j <> ''),
lc AS (SELECT cluster_id, piece, count(*) AS n FROM lp GROUP BY ALL),
lh AS (SELECT cluster_id, '{' || string_agg(to_json(piece)::VARCHAR || ':' || n, ',' ORDER BY n DESC, piece) || '}' AS label FROM lc GROUP BY cluster_id),
cj AS (SELECT cluster_id, string_agg(category, ',') AS j FROM hist WHERE category IS NOT NULL GROUP BY cluster_id),
cp AS (SELECT cluster_id, unnest(string_split(j, ',')) AS piece FROM cj WHERE j <> ''),
cc AS (SELECT cluster_id, piece, count(*) AS n FROM cp GROUP BY ALL),
ch AS (SELECT cluster_id, '{' || string_agg(to_json(piece)::VARCHAR || ':' || n, ',' ORDER BY n DESC, piece) || '}' AS category FROM cc GROUP BY cluster_id),
sizes AS (SELECT cluster_id, count(*) AS num_address FROM clusters GROUP BY cluster_id),
ntx AS (
  SELECT cluster_id, count(*) AS num_tx FROM (SELECT cluster_id, tx_hash FROM sending UNION SELECT cluster_id, tx_hash FROM receiving) GROUP BY cluster_id
),
sp AS (SELECT cluster_id, sum(satoshi) AS sat, sum(usd) AS usd FROM sending GROUP BY cluster_id),
rc AS (SELECT cluster_id, sum(satoshi) AS sat, sum(usd) AS usd FROM receiving GROUP BY cluster_id),
wallet_rows AS (
  SELECT z.cluster_id, CAST(z.num_address AS INTEGER) AS num_address, CAST(coalesce(n.num_tx, 0) AS INTEGER) AS num_tx,
    CAST(coalesce(sp.sat, 0) AS BIGINT) AS total_spent, CAST(coalesce(sp.usd, 0) AS DECIMAL(30,12)) AS total_spent_usd,
    CAST(coalesce(rc.sat, 0) AS BIGINT) AS total_received, CAST(coalesce(rc.usd, 0) AS DECIMAL(30,12)) AS total_received_usd,
    CAST(-1 AS DOUBLE) AS risk_score, lh.label, ch.category,
    CAST(coalesce(rc.sat, 0) - coalesce(sp.sat, 0) AS BIGINT) AS btc_balance,
    CAST(coalesce(rc.usd, 0) - coalesce(sp.usd, 0) AS DECIMAL(30,12)) AS usd_balance
  FROM sizes z LEFT JOIN ntx n USING (cluster_id) LEFT JOIN sp USING (cluster_id) LEFT JOIN rc USING (cluster_id)
  LEFT JOIN lh USING (cluster_id) LEFT JOIN ch USING (cluster_id)
),
wr AS (
  SELECT c.cluster_id, max(r.score) AS score FROM risk r JOIN clusters c USING (address) GROUP BY c.cluster_id
)
SELECT w.cluster_id, w.num_address, w.num_tx, w.total_spent, w.total_spent_usd, w.total_received, w.total_received_usd,
  coalesce(wr.score, w.risk_score) AS risk_score, w.label, w.category, w.btc_balance, w.usd_balance
FROM wallet_rows w LEFT JOIN wr USING (cluster_id)
