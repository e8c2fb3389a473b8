-- uses: chain
f AS (
  SELECT s.cluster_id AS wallet_out, r.cluster_id AS wallet_in, r.satoshi AS in_satoshi, r.usd AS in_usd
  FROM sending s JOIN receiving r USING (tx_hash) WHERE s.cluster_id <> r.cluster_id
),
sizes AS (SELECT cluster_id, count(*) AS n FROM clusters GROUP BY cluster_id),
p AS (
  SELECT least(wallet_out, wallet_in) AS first_cluster, greatest(wallet_out, wallet_in) AS second_cluster,
    CAST(count(*) FILTER (WHERE wallet_out < wallet_in) AS INTEGER) AS num_txes_to_second,
    CAST(count(*) FILTER (WHERE wallet_out > wallet_in) AS INTEGER) AS num_txes_from_second,
    CAST(coalesce(sum(in_satoshi) FILTER (WHERE wallet_out < wallet_in), 0) AS BIGINT) AS total_satoshi_to_second,
    CAST(coalesce(sum(in_usd) FILTER (WHERE wallet_out < wallet_in), 0) AS DECIMAL(30,12)) AS total_usd_to_second,
    CAST(coalesce(sum(in_satoshi) FILTER (WHERE wallet_out > wallet_in), 0) AS BIGINT) AS total_satoshi_from_second,
    CAST(coalesce(sum(in_usd) FILTER (WHERE wallet_out > wallet_in), 0) AS DECIMAL(30,12)) AS total_usd_from_second
  FROM f GROUP BY ALL
)
SELECT p.*, CAST(a.n AS INTEGER) AS first_cluster_size, CAST(b.n AS INTEGER) AS second_cluster_size
FROM p LEFT JOIN sizes a ON a.cluster_id = p.first_cluster LEFT JOIN sizes b ON b.cluster_id = p.second_cluster
