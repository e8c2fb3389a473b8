-- Label rows of the eight document sources, in DuckDB, read with JSON paths.
docs_d AS (SELECT DISTINCT ON (source_index, doc_id) * FROM label_docs ORDER BY source_index, doc_id),
lab_darkweb AS (
  SELECT address, coalesce(json_extract_string(body, '$.data.info.domain'), 'None') AS label,
    'Service > Darkweb > ' || upper(left(t, 1)) || lower(substr(t, 2)) AS category, 'darkweb' AS source,
    CAST(json_extract(body, '$.data.timestamp') AS BIGINT) AS timestamp,
    replace(url_encode(json_extract_string(body, '$.data.info.url')), '%2F', '/') AS note
  FROM (
    SELECT body, json_extract_string(body, '$.data.info.domain_info.category.type') AS t,
      unnest(json_extract_string(body, '$.data.info.cryptocurrency.btc[*].address')) AS address
    FROM docs_d WHERE source_index = 'darkweb'
      AND json_extract_string(body, '$.data.info.domain_info.safety.is_safe') IS NOT NULL
      AND json_extract_string(body, '$.data.info.domain_info.category.type') IS NOT NULL
  ) WHERE address IS NOT NULL
),
lab_walletexplorer AS (
  SELECT json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc') AS address,
    json_extract_string(body, '$.data.info.tags.wallet.name') AS label,
    json_extract_string(body, '$.data.info.tags.wallet.category') AS category, 'walletexplorer.com' AS source,
    CAST(json_extract(body, '$.data.timestamp') AS BIGINT) AS timestamp,
    replace(url_encode(json_extract_string(body, '$.data.info.tags.wallet.url')), '%2F', '/') AS note
  FROM docs_d WHERE source_index = 'walletexplorer'
    AND json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc') IS NOT NULL
),
lab_twitter AS (
  SELECT address, replace(json_extract_string(body, '$.info.tags.actor.preferred_username'), '\', '') AS label,
    'User' AS category, 'twitter.com' AS source, CAST(json_extract(body, '$.timestamp') AS BIGINT) AS timestamp,
    replace(url_encode(json_extract_string(body, '$.info.url')), '%2F', '/') AS note
  FROM (SELECT body, unnest(json_extract_string(body, '$.info.tags.cryptocurrency.address.btc[*]')) AS address
        FROM docs_d WHERE source_index = 'twitter')
  WHERE address IS NOT NULL
),
lab_bitcointalk AS (
  SELECT address, replace(piece, '\', '') AS label, 'User' AS category, 'bitcointalk.org' AS source, timestamp, note
  FROM (
    SELECT address, unnest(string_split(name, ',')) AS piece, timestamp, note FROM (
      SELECT unnest(json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc[*]')) AS address,
        json_extract_string(body, '$.data.info.tags.profile.name') AS name,
        CAST(json_extract(body, '$.data.timestamp') AS BIGINT) AS timestamp,
        replace(url_encode(json_extract_string(body, '$.data.info.url')), '%2F', '/') AS note
      FROM docs_d WHERE source_index = 'bitcointalk'
        AND len(list_filter(json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc[*]'), lambda x: x IS NOT NULL)) > 0
    ) WHERE name IS NOT NULL
  )
),
lab_bitcoinabuse AS (
  SELECT address, replace(piece, '\', '') AS label, category, 'bitcoinabuse.com' AS source, timestamp, note
  FROM (
    SELECT json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc') AS address,
      unnest(string_split(json_extract_string(body, '$.data.info.tags.abuse.report.abuser'), ',')) AS piece,
      json_extract_string(body, '$.data.info.tags.abuse.report.category') AS category,
      CAST(json_extract(body, '$.data.timestamp') AS BIGINT) AS timestamp,
      replace(url_encode(json_extract_string(body, '$.data.info.url')), '%2F', '/') AS note
    FROM docs_d WHERE source_index = 'bitcoinabuse'
      AND length(json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc')) <= 64
      AND json_extract_string(body, '$.data.info.tags.abuse.report.abuser') IS NOT NULL
  )
),
lab_splcenter AS (
  SELECT json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc') AS address,
    json_extract_string(body, '$.data.info.tags.report.report.label') AS label,
    json_extract_string(body, '$.data.info.tags.report.report.category') AS category, 'splcenter.org' AS source,
    CAST(json_extract(body, '$.data.timestamp') AS BIGINT) AS timestamp,
    json_extract_string(body, '$.data.info.tags.report.report.note') AS note
  FROM docs_d WHERE source_index = 'splcenter'
    AND json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc') IS NOT NULL
),
lab_github AS (
  SELECT json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc') AS address,
    json_extract_string(body, '$.data.info.tags.repository.name') AS label,
    json_extract_string(body, '$.data.info.tags.repository.category') AS category, 'github.com' AS source,
    CAST(json_extract(body, '$.data.timestamp') AS BIGINT) AS timestamp,
    replace(json_extract_string(body, '$.data.info.tags.repository.note'), ',', '') AS note
  FROM docs_d WHERE source_index = 'github'
    AND json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc') IS NOT NULL
),
lab_graphsense AS (
  SELECT json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc') AS address,
    json_extract_string(body, '$.data.info.tags.label') AS label,
    json_extract_string(body, '$.data.info.tags.category') AS category, 'graphsense.info' AS source,
    CAST(json_extract(body, '$.data.timestamp') AS BIGINT) AS timestamp,
    json_extract_string(body, '$.data.info.tags.note') AS note
  FROM docs_d WHERE source_index = 'graphsense'
    AND json_extract_string(body, '$.data.info.tags.cryptocurrency.address.btc') IS NOT NULL
),
all_label_rows AS (
  SELECT * FROM lab_darkweb UNION ALL SELECT * FROM lab_walletexplorer UNION ALL SELECT * FROM lab_twitter
  UNION ALL SELECT * FROM lab_bitcointalk UNION ALL SELECT * FROM lab_bitcoinabuse UNION ALL SELECT * FROM lab_splcenter
  UNION ALL SELECT * FROM lab_github UNION ALL SELECT * FROM lab_graphsense
)
