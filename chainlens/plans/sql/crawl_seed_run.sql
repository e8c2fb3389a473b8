-- uses: labels
c AS (
  SELECT json_extract_string(body, '$.data.info.domain') AS domain, count(*) AS documents
  FROM docs_d WHERE source_index = 'darkweb' AND json_extract_string(body, '$.data.info.domain') IS NOT NULL GROUP BY 1
),
r AS (SELECT domain, CAST(row_number() OVER (ORDER BY documents DESC, domain) AS INTEGER) AS rank FROM c)
SELECT domain, rank,
  CASE WHEN domain = '' THEN ''
    ELSE trim(CASE WHEN starts_with(domain, 'http://') OR starts_with(domain, 'https://') THEN domain ELSE 'http://' || domain END, '/') END AS url
FROM r WHERE rank <= 50000
