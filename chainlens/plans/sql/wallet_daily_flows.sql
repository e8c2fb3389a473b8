-- uses: chain
sides AS (
  SELECT cluster_id, tx_hash, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day,
    CAST(satoshi AS HUGEINT) AS s_sat, usd AS s_usd, CAST(0 AS HUGEINT) AS r_sat, CAST(0 AS DECIMAL(30,12)) AS r_usd FROM sending
  UNION ALL
  SELECT cluster_id, tx_hash, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER),
    0, CAST(0 AS DECIMAL(30,12)), satoshi, usd FROM receiving
)
SELECT cluster_id, day, CAST(count(DISTINCT tx_hash) AS INTEGER) AS num_tx,
  CAST(sum(s_sat) AS BIGINT) AS sent_satoshi, CAST(sum(s_usd) AS DECIMAL(30,12)) AS sent_usd,
  CAST(sum(r_sat) AS BIGINT) AS received_satoshi, CAST(sum(r_usd) AS DECIMAL(30,12)) AS received_usd,
  CAST(sum(r_sat) - sum(s_sat) AS BIGINT) AS net_satoshi
FROM sides GROUP BY cluster_id, day
