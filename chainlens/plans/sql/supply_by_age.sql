-- uses: chain
age_bands AS (SELECT * FROM (VALUES (0, 1), (1, 7), (7, 30), (30, 90), (90, 365), (365, 730), (730, 1000000)) AS v(min_age, below)),
chain_days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS d FROM blocks_d)
),
first_spent AS (
  SELECT spent_tx_hash, spent_output_index, DATE '1970-01-01' + CAST(floor(min(block_time) / 86400) AS INTEGER) AS spent
  FROM in_raw GROUP BY ALL
),
lives AS (
  SELECT DATE '1970-01-01' + CAST(floor(block_time / 86400) AS INTEGER) AS born, s.spent, o.value,
    CAST(CAST(o.value AS DECIMAL(38,0)) * usd_rate * 0.00000001 AS DECIMAL(30,12)) AS usd
  FROM out_entries o LEFT JOIN first_spent s ON s.spent_tx_hash = o.tx_hash AND s.spent_output_index = o.index
  WHERE o.type IS DISTINCT FROM 'nulldata'
)
SELECT day, min_age, count(born) AS coins, CAST(coalesce(sum(value), 0) AS BIGINT) AS satoshi,
  CAST(coalesce(sum(usd), 0) AS DECIMAL(30,12)) AS cost_usd
FROM chain_days CROSS JOIN age_bands
LEFT JOIN lives ON born <= day - min_age AND born > day - below AND (spent IS NULL OR spent > day)
GROUP BY day, min_age
