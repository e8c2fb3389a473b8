-- Address scores from abuse-report lines and safe darkweb pages, in DuckDB.
abuse_lines AS (
  SELECT line_id, line,
    regexp_extract(line, '^(?:"(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^",][^,]*|),("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^",][^,]*|)', 1) AS raw
  FROM abuse_csv_lines
  WHERE regexp_matches(line, '^(?:"(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^",][^,]*|),("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^",][^,]*|)')
),
abuse_reports AS (
  SELECT line_id, address FROM (
    SELECT line_id, CASE WHEN starts_with(raw, '"')
      THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"') || regexp_extract(raw, '^"((?:[^"]|"")*)"?(.*)$', 2)
      ELSE raw END AS address
    FROM abuse_lines
  ) WHERE address <> 'address'
),
abuse AS (SELECT address, count(*) AS reports, 1.0 / (1.0 + 1.0 / count(*)) AS score FROM abuse_reports GROUP BY address),
risk_docs AS (SELECT DISTINCT ON (source_index, doc_id) * FROM label_docs ORDER BY source_index, doc_id),
pages AS (
  SELECT json_extract_string(body, '$.data.info.cryptocurrency.btc[0].address') AS address,
    CAST(json_extract(body, '$.data.info.domain_info.safety.score') AS DOUBLE) AS score
  FROM risk_docs WHERE source_index = 'darkweb' AND json_extract_string(body, '$.data.info.domain_info.safety.is_safe') = 'true'
),
safety AS (
  SELECT address, count(*) AS pages, CAST(avg(CAST(score AS DECIMAL(38,18))) AS DOUBLE) AS score
  FROM pages WHERE address IS NOT NULL AND score IS NOT NULL GROUP BY address
),
risk AS (
  SELECT coalesce(a.address, s.address) AS address, coalesce((a.score + s.score) / 2, a.score, s.score) AS score
  FROM abuse a FULL JOIN safety s ON a.address = s.address
)
