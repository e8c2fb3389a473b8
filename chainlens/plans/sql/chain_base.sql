-- Relations every Bitcoin reference query builds on, in DuckDB:
-- distinct blocks and transactions, daily closes, valued and resolved
-- input and output rows, the transaction table and the address clusters
-- (reachability by recursion, a different method from the Spark job).
blocks_d AS (
  SELECT DISTINCT ON (hash) number, hash, timestamp, transaction_count FROM btc_blocks ORDER BY hash
),
block_time AS (
  SELECT number AS height, arg_min(timestamp, hash) AS block_time FROM blocks_d GROUP BY number
),
fetch_days AS (
  SELECT fetch_id, fetched_at, e.key AS day, e.value AS usd_rate
  FROM (SELECT fetch_id, fetched_at, unnest(map_entries(bpi)) AS e FROM btc_price_feed)
),
prices AS (
  SELECT CAST(day AS DATE) AS rate_date, usd_rate
  FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM fetch_days)
  WHERE rn = 1
),
txs_d AS (SELECT DISTINCT ON (hash) * FROM btc_txs ORDER BY hash),
tx_priced AS (
  SELECT t.*, b.block_time,
    CASE WHEN DATE '1970-01-01' + CAST(floor(b.block_time / 86400) AS INTEGER) < DATE '2010-07-18'
         THEN CAST(0 AS DECIMAL(12,4)) ELSE p.usd_rate END AS usd_rate
  FROM txs_d t JOIN block_time b ON t.block_number = b.height
  LEFT JOIN prices p ON p.rate_date = DATE '1970-01-01' + CAST(floor(b.block_time / 86400) AS INTEGER)
),
out_entries AS (
  SELECT hash AS tx_hash, block_number, block_time, usd_rate,
    o.index AS index, o.addresses AS addresses, o.type AS type, o.value AS value, o.required_signatures AS required_signatures
  FROM (SELECT *, unnest(outputs) AS o FROM tx_priced)
),
in_raw AS (
  SELECT hash AS tx_hash, block_number, block_time, usd_rate, output_value,
    NOT (input_value IS NULL AND NOT is_coinbase) AS resolved, i.addresses IS NULL AS fill,
    i.index AS index, i.spent_tx_hash AS spent_tx_hash, i.spent_output_index AS spent_output_index,
    i.addresses AS addresses, i.type AS type, i.value AS value, i.required_signatures AS required_signatures
  FROM (SELECT *, unnest(inputs) AS i FROM tx_priced)
),
in_entries AS (
  SELECT tx_hash, block_number, block_time, usd_rate, output_value, index, spent_tx_hash, spent_output_index,
    addresses, type, value, required_signatures, resolved
  FROM in_raw WHERE NOT fill
  UNION ALL
  SELECT r.tx_hash, r.block_number, r.block_time, r.usd_rate, r.output_value, r.index, r.spent_tx_hash,
    r.spent_output_index, o.addresses, o.type, o.value, o.required_signatures, r.resolved
  FROM in_raw r LEFT JOIN out_entries o ON o.tx_hash = r.spent_tx_hash AND o.index = r.spent_output_index
  WHERE r.fill
),
input_rows AS (
  SELECT tx_hash, index, required_signatures, spent_output_index, spent_tx_hash, type AS address_type,
    value AS tx_value, unnest(addresses) AS address,
    CAST(CAST(value AS DECIMAL(38,0)) * usd_rate * 0.00000001 AS DECIMAL(30,12)) AS usd_value,
    CAST(block_number AS INTEGER) AS block_number, block_time AS timestamp
  FROM in_entries
),
output_rows AS (
  SELECT tx_hash, index, required_signatures, type AS address_type, value AS tx_value, unnest(addresses) AS address,
    CAST(CAST(value AS DECIMAL(38,0)) * usd_rate * 0.00000001 AS DECIMAL(30,12)) AS usd_value,
    CAST(block_number AS INTEGER) AS block_number, block_time AS timestamp
  FROM out_entries
),
derived AS (
  SELECT tx_hash, CASE WHEN count(value) = count(*) THEN sum(value) END AS dv
  FROM in_entries WHERE NOT resolved GROUP BY tx_hash
),
tx_rows AS (
  SELECT hash, CAST(block_number AS INTEGER) AS block_number, index,
    CAST(CASE WHEN is_coinbase THEN coalesce(fee, 0) WHEN input_value IS NULL THEN dv - output_value ELSE fee END AS BIGINT) AS fee,
    CAST(CASE WHEN is_coinbase THEN coalesce(input_value, 0) ELSE coalesce(input_value, dv) END AS BIGINT) AS input_value,
    output_value, is_coinbase, input_count, output_count,
    CAST(CAST(CASE WHEN is_coinbase THEN coalesce(input_value, 0) ELSE coalesce(input_value, dv) END AS DECIMAL(38,0)) * usd_rate * 0.00000001 AS DECIMAL(30,12)) AS input_usd_value,
    CAST(CAST(output_value AS DECIMAL(38,0)) * usd_rate * 0.00000001 AS DECIMAL(30,12)) AS output_usd_value,
    block_time AS timestamp
  FROM tx_priced LEFT JOIN derived ON derived.tx_hash = tx_priced.hash
),
in_addr AS (SELECT DISTINCT tx_hash, address FROM input_rows),
anchors AS (SELECT tx_hash, min(address) AS anchor FROM in_addr GROUP BY tx_hash),
links AS (SELECT DISTINCT i.address, a.anchor FROM in_addr i JOIN anchors a USING (tx_hash)),
undirected AS (SELECT address AS a, anchor AS b FROM links UNION SELECT anchor, address FROM links),
reach(node, comp) AS (
  SELECT a, a FROM undirected
  UNION
  SELECT u.b, r.comp FROM reach r JOIN undirected u ON r.node = u.a WHERE r.comp < u.b
),
input_clusters AS (SELECT node AS address, min(comp) AS cluster_id FROM reach GROUP BY node),
all_addresses AS (SELECT address FROM input_rows UNION SELECT address FROM output_rows),
clusters AS (
  SELECT a.address, coalesce(c.cluster_id, a.address) AS cluster_id
  FROM all_addresses a LEFT JOIN input_clusters c USING (address)
),
sending AS (
  SELECT i.tx_hash, c.cluster_id, i.block_number, i.timestamp, sum(i.tx_value) AS satoshi,
    CAST(sum(i.usd_value) AS DECIMAL(30,12)) AS usd, count(*) AS n_rows
  FROM input_rows i JOIN clusters c USING (address) GROUP BY ALL
),
receiving AS (
  SELECT o.tx_hash, c.cluster_id, o.block_number, o.timestamp, sum(o.tx_value) AS satoshi,
    CAST(sum(o.usd_value) AS DECIMAL(30,12)) AS usd, count(*) AS n_rows
  FROM output_rows o JOIN clusters c USING (address) GROUP BY ALL
)
