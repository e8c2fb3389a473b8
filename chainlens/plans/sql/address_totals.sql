-- uses: chain
s AS (SELECT address, sum(tx_value) AS sat, sum(usd_value) AS usd FROM input_rows GROUP BY address),
r AS (SELECT address, sum(tx_value) AS sat, sum(usd_value) AS usd FROM output_rows GROUP BY address)
SELECT c.cluster_id, c.address,
  CAST(coalesce(s.sat, 0) AS BIGINT) AS total_spent_satoshi, CAST(coalesce(s.usd, 0) AS DECIMAL(30,12)) AS total_spent_usd,
  CAST(coalesce(r.sat, 0) AS BIGINT) AS total_received_satoshi, CAST(coalesce(r.usd, 0) AS DECIMAL(30,12)) AS total_received_usd
FROM clusters c LEFT JOIN s USING (address) LEFT JOIN r USING (address)
