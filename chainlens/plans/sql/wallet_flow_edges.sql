-- uses: chain
SELECT s.tx_hash, s.cluster_id AS wallet_out, r.cluster_id AS wallet_in, CAST(s.satoshi AS BIGINT) AS out_satoshi, s.usd AS out_usd,
  CAST(r.satoshi AS BIGINT) AS in_satoshi, r.usd AS in_usd, r.block_number, r.timestamp
FROM sending s JOIN receiving r USING (tx_hash)
