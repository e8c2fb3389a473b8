-- uses: chain
seen AS (
  SELECT DISTINCT address, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day
  FROM (SELECT address, timestamp FROM input_rows UNION ALL SELECT address, timestamp FROM output_rows)
),
tx_days AS (SELECT *, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day FROM tx_rows)
SELECT day, count(*) AS blocks,
  (SELECT count(*) FROM tx_days t WHERE t.day = d.day) AS transactions,
  (SELECT coalesce(sum(input_value - output_value), 0) FROM tx_days t WHERE t.day = d.day AND NOT is_coinbase) AS fee,
  (SELECT coalesce(sum(output_value), 0) FROM tx_days t WHERE t.day = d.day) AS output_value,
  (SELECT coalesce(sum(output_usd_value), 0) FROM tx_days t WHERE t.day = d.day) AS output_usd_value,
  (SELECT count(*) FROM seen s WHERE s.day = d.day) AS active_addresses,
  (SELECT count(*) FROM (SELECT min(day) AS day FROM seen GROUP BY address) s WHERE s.day = d.day) AS new_addresses
FROM (SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day FROM blocks_d) d GROUP BY day
