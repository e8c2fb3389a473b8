-- uses: labels
c AS (
  SELECT json_extract_string(body, '$.data.info.domain') AS domain, count(*) AS documents
  FROM docs_d WHERE source_index = 'darkweb' AND json_extract_string(body, '$.data.info.domain') IS NOT NULL GROUP BY 1
)
SELECT domain, documents, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY documents DESC, domain) AS rank FROM c
) WHERE rank <= 50000
