-- uses: chain
SELECT s.tx_hash, s.cluster_id AS wallet_out, r.cluster_id AS wallet_in,
  CAST(s.satoshi * r.n_rows AS BIGINT) AS out_satoshi, CAST(s.usd * r.n_rows AS DECIMAL(30,12)) AS out_usd,
  CAST(r.satoshi * s.n_rows AS BIGINT) AS in_satoshi, CAST(r.usd * s.n_rows AS DECIMAL(30,12)) AS in_usd, r.block_number, r.timestamp
FROM sending s JOIN receiving r USING (tx_hash)
